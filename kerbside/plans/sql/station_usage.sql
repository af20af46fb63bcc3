SELECT codigo_estacion,
       nombre_estacion,
       sum(viajeros_subidos)::BIGINT AS total_boardings,
       sum(viajeros_bajados)::BIGINT AS total_alightings,
       sum(viajeros_subidos + viajeros_bajados)::BIGINT AS total_passenger_flow,
       avg(viajeros_subidos) AS avg_boardings_per_slot,
       avg(viajeros_bajados) AS avg_alightings_per_slot
FROM ${trusted_passenger_volume}
GROUP BY ALL

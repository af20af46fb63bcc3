SELECT *, round(100 * total_passenger_flow / nullif(sum(total_passenger_flow) OVER (), 0), 1) AS flow_share_pct
FROM (
    SELECT district_code,
           (
               SELECT min(nom)
               FROM admin_boundaries
               WHERE codi_ua = district_code AND ingest_date = (SELECT max(ingest_date) FROM admin_boundaries)
           ) AS district_name,
           count(DISTINCT codigo_estacion) AS num_stations,
           sum(viajeros_subidos)::BIGINT AS total_boardings,
           sum(viajeros_bajados)::BIGINT AS total_alightings,
           sum(viajeros_subidos + viajeros_bajados)::BIGINT AS total_passenger_flow
    FROM ${trusted_passenger_volume} JOIN station_districts USING (nombre_estacion)
    WHERE district_code <> 'XX'
    GROUP BY district_code
)

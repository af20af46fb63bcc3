SELECT row_number() OVER (ORDER BY total_passengers DESC NULLS LAST, tramo_horario NULLS LAST)::INT AS slot_rank, *
FROM (
    SELECT tramo_horario,
           sum(viajeros_subidos)::BIGINT AS total_boardings,
           sum(viajeros_bajados)::BIGINT AS total_alightings,
           sum(viajeros_subidos + viajeros_bajados)::BIGINT AS total_passengers
    FROM ${trusted_passenger_volume}
    GROUP BY tramo_horario
)
QUALIFY slot_rank <= 10

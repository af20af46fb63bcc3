SELECT codigo_estacion,
       nombre_estacion,
       tramo_horario AS peak_hour,
       sum(viajeros_subidos + viajeros_bajados)::BIGINT AS peak_flow
FROM ${trusted_passenger_volume}
GROUP BY codigo_estacion, nombre_estacion, tramo_horario
QUALIFY row_number() OVER (
    PARTITION BY codigo_estacion ORDER BY peak_flow DESC NULLS LAST, tramo_horario NULLS LAST, nombre_estacion
) = 1

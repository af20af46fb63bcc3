SELECT row_number() OVER (
           ORDER BY total_passenger_flow DESC NULLS LAST, codigo_estacion, nombre_estacion
       )::INT AS station_rank,
       codigo_estacion, nombre_estacion, total_boardings, total_alightings, total_passenger_flow
FROM ${station_usage}
QUALIFY station_rank <= 10

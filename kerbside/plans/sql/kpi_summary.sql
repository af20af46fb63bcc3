WITH top_district AS (
    SELECT district_name, total_passenger_flow
    FROM (
        SELECT 1 AS preference, district_code, district_name, total_passenger_flow FROM ${district_flow}
        UNION ALL SELECT 2, NULL, 'N/A', 0
    )
    ORDER BY preference, total_passenger_flow DESC NULLS LAST, district_code
    LIMIT 1
), years AS (
    SELECT year, avg(co2_intensity) AS intensity FROM ${co2_trends} GROUP BY year
)
SELECT (SELECT count(DISTINCT codigo_estacion) FROM ${station_usage}) AS total_stations,
       (SELECT sum(total_passenger_flow)::BIGINT FROM ${station_usage}) AS total_daily_passengers,
       (SELECT nombre_estacion FROM ${top_stations} WHERE station_rank = 1) AS busiest_station,
       (SELECT total_passenger_flow FROM ${top_stations} WHERE station_rank = 1) AS busiest_station_flow,
       (SELECT tramo_horario FROM ${peak_slots} WHERE slot_rank = 1) AS system_peak_hour,
       (SELECT total_passengers FROM ${peak_slots} WHERE slot_rank = 1) AS peak_hour_passengers,
       (SELECT max(year) FROM years) AS latest_year,
       (SELECT intensity FROM years ORDER BY year DESC LIMIT 1) AS latest_co2_intensity,
       (SELECT intensity FROM years WHERE year = 2013)
           - (SELECT intensity FROM years WHERE year = 2019) AS co2_reduction_2013_2019,
       (SELECT avg(electric_percentage) FROM ${energy_mix} WHERE year = 2019) AS electric_percentage_2019,
       (SELECT trunc(fsum(environmental_investment))::BIGINT FROM ${investment_return})
           AS total_environmental_investment,
       (SELECT count(*) FROM ${district_flow}) AS districts_with_stations,
       (SELECT district_name FROM top_district) AS busiest_district,
       (SELECT total_passenger_flow FROM top_district) AS busiest_district_flow

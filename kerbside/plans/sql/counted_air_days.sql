WITH readings AS (
    SELECT * EXCLUDE (reading_id, received_at), min(reading_id) AS arrival FROM ${dated_air_readings} GROUP BY ALL
), parsed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(latitud, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN latitud::DOUBLE END AS latitud,
        CASE WHEN regexp_full_match(longitud, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN longitud::DOUBLE END AS longitud
    )
    FROM readings
)
SELECT day,
       nom_estacio,
       avg(list_sum(hours) / 24) FILTER (list_count(hours) = 24) AS average_contaminant,
       arg_min(latitud, arrival) AS latitud,
       arg_min(longitud, arrival) AS longitud,
       arg_min(contaminant, arrival) AS contaminant,
       arg_min(unitats, arrival) AS unitats,
       arg_min(municipi, arrival) AS municipi,
       arg_min(area_urbana, arrival) AS area_urbana,
       arg_min(codi_eoi, arrival) AS codi_eoi,
       count(*) AS readings,
       count(*) FILTER (list_count(hours) = 24) AS complete_readings
FROM parsed
GROUP BY day, nom_estacio

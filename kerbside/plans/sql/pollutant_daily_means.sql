SELECT day, nom_estacio, contaminant, unitats,
       list_count(hours)::INT AS valid_hours,
       list_avg(hours) AS mean_value,
       list_max(hours) AS max_value,
       CASE WHEN max_value IS NOT NULL THEN list_position(hours, max_value) END AS peak_hour
FROM ${latest_air_readings}

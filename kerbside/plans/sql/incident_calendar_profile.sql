WITH points AS (
    SELECT *,
           hour(point_time)::INT AS hour_of_day,
           count(cause) OVER (PARTITION BY road_category, day_of_week, hour(point_time), cause) AS same_cause
    FROM ${trusted_incident_points}
)
SELECT road_category, day_of_week, hour_of_day, is_weekend,
       count(*) AS incident_points,
       count(DISTINCT incident_id) AS incidents,
       avg(abs(pk_end - pk_start)) FILTER (NOT isnan(pk_end - pk_start)) AS mean_stretch_km,
       first(cause ORDER BY same_cause DESC, cause) AS top_cause
FROM points
GROUP BY ALL

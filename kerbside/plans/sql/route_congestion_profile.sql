WITH observed AS (
    SELECT *
    FROM ${route_congestion_levels} JOIN route_polls USING (poll_id)
    WHERE "error" IS NULL
    QUALIFY poll_id = max(poll_id) OVER (PARTITION BY route_name, run_at)
)
SELECT route_name,
       hour(run_at AT TIME ZONE 'UTC')::INT AS hour_of_day,
       count(*) AS observations,
       count(*) FILTER (congestion_level = 'red') AS red_count,
       count(*) FILTER (congestion_level = 'orange') AS orange_count,
       count(*) FILTER (congestion_level = 'green') AS green_count,
       avg(ratio) AS mean_ratio,
       max(duration_in_traffic_sec - duration_sec) AS max_delay_sec
FROM observed
GROUP BY ALL

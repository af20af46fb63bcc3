SELECT poll_id,
       route_name,
       received_at AT TIME ZONE 'UTC' AS received_at,
       congestion_level,
       duration_in_traffic_sec,
       lag(congestion_level) OVER in_order AS previous_level,
       lag(duration_in_traffic_sec) OVER in_order AS previous_traffic_sec
FROM ${route_congestion_levels} JOIN route_polls USING (poll_id)
WHERE "error" IS NULL
WINDOW in_order AS (PARTITION BY route_name ORDER BY poll_id)
QUALIFY congestion_level IS DISTINCT FROM previous_level OR duration_in_traffic_sec <> previous_traffic_sec

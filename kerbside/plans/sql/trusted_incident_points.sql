SELECT id AS incident_id,
       road,
       nullif(cause, '') AS cause,
       nullif(direction, '') AS direction,
       date_trunc('second', timestamp AT TIME ZONE 'UTC') AS point_time,
       pk_start, pk_end, latitude AS lat, longitude AS lon, description,
       dayname(point_time) AS day_of_week,
       (day_of_week IN ('Saturday', 'Sunday'))::INT AS is_weekend,
       if(starts_with(road, 'A'), 'Major', 'Minor') AS road_category
FROM road_incidents
WHERE timestamp IS NOT NULL AND cause IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
  AND regexp_matches(road, 'A-2|AP-7|B-10|B-20|B-23|B-30|C-16|C-31|C-32|C-58|N-II')
QUALIFY msg_id = max(msg_id) OVER (PARTITION BY id, road, cause, nullif(direction, ''), point_time)

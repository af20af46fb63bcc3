WITH answers AS (
    SELECT poll_id, ruta, CASE WHEN json_valid(response) THEN response END AS answer FROM route_polls
), fields AS (
    SELECT poll_id,
           ruta,
           answer ->> '$.status' AS status,
           try_cast(answer ->> '$.routes[0].legs[0].duration.value' AS BIGINT) AS plain,
           try_cast(answer ->> '$.routes[0].legs[0].duration_in_traffic.value' AS BIGINT) AS in_traffic
    FROM answers
)
SELECT poll_id,
       translate(ruta, ' /', '__') AS route_name,
       CASE WHEN ruta IS NULL THEN 'no_name'
            WHEN status IS NULL THEN 'broken'
            WHEN status <> 'OK' THEN status
            WHEN plain IS NULL THEN 'no_leg'
            WHEN plain = 0 THEN 'zero_duration' END AS "error",
       CASE WHEN "error" IS NULL THEN plain END AS duration_sec,
       CASE WHEN "error" IS NULL THEN coalesce(in_traffic, plain) END AS duration_in_traffic_sec,
       duration_in_traffic_sec / duration_sec AS ratio,
       CASE WHEN ratio > 1.3 THEN 'red' WHEN ratio > 1.1 THEN 'orange' WHEN ratio <= 1.1 THEN 'green' END
           AS congestion_level
FROM fields

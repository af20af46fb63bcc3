WITH gaps AS (
    SELECT *,
           epoch_us(received_at) - lag(epoch_us(received_at)) OVER (PARTITION BY id ORDER BY received_at, msg_id) AS gap
    FROM road_incidents
    WHERE id <> 0
), numbered AS (
    SELECT *,
           count(*) FILTER (gap IS NULL OR gap > 15 * 60 * 1000000)
               OVER (PARTITION BY id ORDER BY received_at, msg_id) AS spell_no
    FROM gaps
)
SELECT id AS incident_id,
       spell_no::INT AS spell_no,
       min(received_at) AT TIME ZONE 'UTC' AS first_seen,
       max(received_at) AT TIME ZONE 'UTC' AS last_seen,
       count(*) AS messages,
       count(DISTINCT date_trunc('second', timestamp)) AS versions,
       max(level) AS max_level,
       last(road ORDER BY received_at, msg_id) AS road,
       last(cause ORDER BY received_at, msg_id) AS cause
FROM numbered
GROUP BY id, spell_no

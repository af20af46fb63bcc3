SELECT batch_no,
       min(msg_id) AS first_msg_id,
       max(msg_id) AS last_msg_id,
       count(*)::INT AS records,
       count(*) = 10 AS complete,
       count(DISTINCT strftime(timestamp AT TIME ZONE 'UTC', '%Y-%m'))::INT AS event_months
FROM (SELECT *, (row_number() OVER (ORDER BY msg_id) - 1) // 10 AS batch_no FROM road_incidents)
GROUP BY batch_no

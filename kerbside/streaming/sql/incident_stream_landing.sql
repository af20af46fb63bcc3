SELECT msg_id,
       strftime(timestamp AT TIME ZONE 'UTC', '%Y-%m') AS year_month,
       * EXCLUDE (msg_id, received_at) REPLACE (timestamp AT TIME ZONE 'UTC' AS timestamp)
FROM road_incidents
WHERE timestamp IS NOT NULL

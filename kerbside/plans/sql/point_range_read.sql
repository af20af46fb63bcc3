SELECT incident_id::VARCHAR AS incident_id, road, cause, direction, point_time, lat, lon, NULL::DOUBLE AS value
FROM ${trusted_incident_points}
WHERE point_time >= TIMESTAMP '2025-05-01' AND point_time < TIMESTAMP '2025-06-01'

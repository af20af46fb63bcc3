SELECT road, cause, count(*) AS incident_count, avg(lat) AS lat, avg(lon) AS lon
FROM ${trusted_incident_points}
WHERE cause IS NOT NULL
GROUP BY road, cause

WITH checked AS (
    SELECT count(*) AS element_count, [
        ('lat', 'not_null', count(*) - count(lat)),
        ('lon', 'not_null', count(*) - count(lon)),
        ('cause', 'not_null', count(*) - count(cause)),
        ('point_time', 'not_null', count(*) - count(point_time)),
        ('lat', 'between', count(*) FILTER (abs(lat) > 90)),
        ('lon', 'between', count(*) FILTER (abs(lon) > 180)),
        ('cause', 'of_type', count(*) FILTER (typeof(cause) <> 'VARCHAR'))
    ] AS outcomes
    FROM ${trusted_incident_points}
)
SELECT 'trusted_incident_points' AS dataset,
       outcome[1] AS column_name,
       outcome[2] AS rule,
       element_count,
       outcome[3] AS unexpected_count,
       outcome[3] = 0 AS success
FROM (SELECT element_count, unnest(outcomes) AS outcome FROM checked)

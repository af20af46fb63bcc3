WITH counts AS (
    SELECT DISTINCT * FROM passenger_volume WHERE codigo_estacion IS NOT NULL AND nombre_estacion IS NOT NULL
), pairs AS (
    SELECT ingest_date AS newer_date, lag(ingest_date) OVER (ORDER BY ingest_date) AS previous_date
    FROM (SELECT DISTINCT ingest_date FROM passenger_volume)
    QUALIFY previous_date IS NOT NULL
), newer AS (
    SELECT * EXCLUDE (ingest_date) FROM pairs JOIN counts ON ingest_date = newer_date
), older AS (
    SELECT * EXCLUDE (ingest_date) FROM pairs JOIN counts ON ingest_date = previous_date
), sides AS (
    SELECT *, 'newer' AS side FROM newer
    UNION ALL SELECT *, 'older' FROM older
    UNION ALL SELECT *, 'added' FROM (FROM newer EXCEPT FROM older)
    UNION ALL SELECT *, 'removed' FROM (FROM older EXCEPT FROM newer)
)
SELECT newer_date AS ingest_date,
       codigo_estacion,
       previous_date,
       CASE WHEN NOT bool_or(side = 'older') THEN 'added'
            WHEN NOT bool_or(side = 'newer') THEN 'removed'
            WHEN bool_or(side IN ('added', 'removed')) THEN 'changed'
            ELSE 'same' END AS status,
       count(*) FILTER (side = 'added') AS added_rows,
       count(*) FILTER (side = 'removed') AS removed_rows,
       (coalesce(sum(viajeros_subidos + viajeros_bajados) FILTER (side = 'newer'), 0)
        - coalesce(sum(viajeros_subidos + viajeros_bajados) FILTER (side = 'older'), 0))::BIGINT AS flow_change
FROM sides
GROUP BY newer_date, codigo_estacion, previous_date

WITH snapshots AS (
    SELECT 'passenger_volume' AS dataset, ingest_date, count(*) AS row_count FROM passenger_volume GROUP BY ALL
    UNION ALL SELECT 'environmental_indicators', ingest_date, count(*) FROM environmental_indicators GROUP BY ALL
    UNION ALL SELECT 'admin_boundaries', ingest_date, count(*) FROM admin_boundaries GROUP BY ALL
), aged AS (
    SELECT *, (max(ingest_date) OVER () - ingest_date)::INT AS age_days FROM snapshots
)
SELECT *, age_days > 30 AS expired, count(*) FILTER (age_days > 30) OVER (PARTITION BY dataset) AS expired_snapshots
FROM aged

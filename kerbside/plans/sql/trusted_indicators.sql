SELECT DISTINCT operator_id,
       year,
       CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (operator_id, year, ingest_date)))
            THEN COLUMNS(* EXCLUDE (operator_id, year, ingest_date)) END AS '\0',
       ingest_date
FROM environmental_indicators
WHERE ingest_date = (SELECT max(ingest_date) FROM environmental_indicators) AND year IS NOT NULL

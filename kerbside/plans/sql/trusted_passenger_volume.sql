SELECT DISTINCT *
FROM passenger_volume
WHERE ingest_date = (SELECT max(ingest_date) FROM passenger_volume)
  AND codigo_estacion IS NOT NULL
  AND nombre_estacion IS NOT NULL

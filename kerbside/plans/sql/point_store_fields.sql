WITH incidents AS (
    SELECT 'traffic_incidents' AS measurement,
           concat_ws(',', 'cause=' || cause, 'direction=' || direction, 'incident_id=' || incident_id, 'road=' || road)
               AS series,
           point_time, pk_start, pk_end, lat, lon
    FROM ${trusted_incident_points}
), emissions AS (
    SELECT 'emissions' AS measurement,
           concat_ws(
               ',',
               'area_urbana=' || nullif(area_urbana, ''),
               'contaminant=' || nullif(contaminant, ''),
               'municipi=' || nullif(municipi, ''),
               'nom_estacio=' || nom_estacio
           ) AS series,
           day::TIMESTAMP AS point_time, average_contaminant, latitud, longitud
    FROM ${trusted_air_days}
)
SELECT *
FROM (
    FROM incidents UNPIVOT (field_value FOR field_name IN (pk_start, pk_end, lat, lon))
    UNION ALL
    FROM emissions UNPIVOT (field_value FOR field_name IN (average_contaminant, latitud, longitud))
)
WHERE NOT isnan(field_value)

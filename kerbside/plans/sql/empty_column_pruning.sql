WITH filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM air_readings) ON COLUMNS(*) INTO NAME column_name VALUE filled_rows
), wanted AS (
    SELECT *
    FROM unnest([
        'data', 'latitud', 'longitud', 'contaminant', 'unitats', 'municipi', 'nom_estacio', 'area_urbana', 'codi_eoi',
        'altitud', 'comarca'
    ]) WITH ORDINALITY AS names (column_name, column_index)
)
SELECT column_name,
       column_index::INT AS column_index,
       filled.filled_rows IS NOT NULL AS present,
       coalesce(filled.filled_rows, 0) AS filled_rows,
       coalesce(filled.filled_rows, 0) > 0 AS kept
FROM wanted LEFT JOIN filled USING (column_name)

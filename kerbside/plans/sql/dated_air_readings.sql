SELECT *,
       CASE WHEN regexp_matches(data, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(left(data, 10) AS DATE) END AS day,
       [
           CASE WHEN regexp_full_match(h, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN h::DOUBLE END
           FOR h IN list_value(*COLUMNS('^h[0-9]{2}'))
       ] AS hours
FROM air_readings
WHERE day IS NOT NULL AND nom_estacio <> ''

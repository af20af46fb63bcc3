WITH operators AS (
    SELECT operator_id,
           min(year) AS first_year,
           max(year) AS last_year,
           list(intensidad_carbono_g_co2_ut ORDER BY year, intensidad_carbono_g_co2_ut NULLS LAST) AS series,
           sum(gwh_traccion_electrica) FILTER (year = 2019 AND gwh_l_diesel IS NOT NULL) AS electric,
           sum(gwh_l_diesel) FILTER (year = 2019 AND gwh_traccion_electrica IS NOT NULL) AS diesel
    FROM ${trusted_indicators}
    GROUP BY operator_id
)
SELECT operator_id, first_year, last_year,
       series[1] AS first_intensity,
       series[-1] AS last_intensity,
       (series[-1] - series[1]) / nullif(series[1], 0) * 100 AS total_change_pct,
       round(100 * electric / nullif(electric + diesel, 0), 1) AS electric_share_pct,
       round(100 * diesel / nullif(electric + diesel, 0), 1) AS diesel_share_pct
FROM operators

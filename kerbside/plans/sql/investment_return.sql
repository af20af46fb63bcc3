WITH series AS (
    SELECT operator_id, year,
           gastos_inversiones_ambientales_euros AS environmental_investment,
           intensidad_carbono_g_co2_ut AS co2_intensity
    FROM ${trusted_indicators}
), compared AS (
    SELECT *,
           lag(co2_intensity) OVER (
               PARTITION BY operator_id ORDER BY year, co2_intensity NULLS LAST, environmental_investment NULLS LAST
           ) - co2_intensity AS reduction
    FROM series
    QUALIFY year > min(year) OVER (PARTITION BY operator_id)
)
SELECT * EXCLUDE (reduction),
       round(reduction, 2) AS co2_reduction,
       CASE WHEN reduction > 0 AND environmental_investment > 0
            THEN round(reduction / environmental_investment * 1000000, 4) END AS co2_reduction_per_million_invested
FROM compared

WITH series AS (
    SELECT operator_id, year, intensidad_carbono_g_co2_ut AS co2_intensity, gwh_total AS total_energy_gwh,
           row_number() OVER (
               PARTITION BY operator_id ORDER BY year, intensidad_carbono_g_co2_ut NULLS LAST, gwh_total NULLS LAST
           ) AS place
    FROM ${trusted_indicators}
), filled AS (
    SELECT *,
           last_value(co2_intensity IGNORE NULLS) OVER so_far AS intensity,
           last_value(total_energy_gwh IGNORE NULLS) OVER so_far AS energy
    FROM series
    WINDOW so_far AS (PARTITION BY operator_id ORDER BY place)
)
SELECT operator_id, year, co2_intensity, total_energy_gwh,
       co2_intensity * total_energy_gwh * 1000000 AS estimated_total_co2_kg,
       (intensity / nullif(lag(intensity) OVER in_order, 0) - 1) * 100 AS co2_intensity_change_pct,
       (energy / nullif(lag(energy) OVER in_order, 0) - 1) * 100 AS energy_change_pct
FROM filled
WINDOW in_order AS (PARTITION BY operator_id ORDER BY place)

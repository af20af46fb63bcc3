SELECT operator_id, year, gwh_traccion_electrica, gwh_l_diesel, gwh_total, intensidad_energetica_wh_ut,
       round(100 * gwh_traccion_electrica / nullif(gwh_total, 0), 2) AS electric_percentage,
       round(100 * gwh_l_diesel / nullif(gwh_total, 0), 2) AS diesel_percentage
FROM ${trusted_indicators}

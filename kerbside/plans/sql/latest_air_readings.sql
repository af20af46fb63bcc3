SELECT * FROM ${dated_air_readings}
QUALIFY reading_id = max(reading_id) OVER (PARTITION BY day, nom_estacio, contaminant)

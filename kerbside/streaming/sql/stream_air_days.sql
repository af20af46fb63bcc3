SELECT * FROM ${counted_air_days}

SELECT * EXCLUDE (readings, complete_readings) FROM ${counted_air_days}

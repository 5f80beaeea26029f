SELECT * EXCLUDE (date, hour, day_of_week) FROM clean_readings

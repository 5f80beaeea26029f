SELECT timestamp, factory_id, line_id,
    coalesce(count(DISTINCT vibration_mm_s) OVER line > 1
        AND abs(vibration_mm_s - avg(vibration_mm_s) OVER line) > 3 * stddev_samp(vibration_mm_s) OVER line,
        false) AS vibration_outlier,
    coalesce(count(DISTINCT temperature_c) OVER line > 1
        AND abs(temperature_c - avg(temperature_c) OVER line) > 3 * stddev_samp(temperature_c) OVER line,
        false) AS temperature_outlier,
    coalesce(count(DISTINCT pressure_bar) OVER line > 1
        AND abs(pressure_bar - avg(pressure_bar) OVER line) > 3 * stddev_samp(pressure_bar) OVER line,
        false) AS pressure_outlier,
    vibration_outlier OR temperature_outlier OR pressure_outlier AS is_outlier
FROM current_readings
WINDOW line AS (PARTITION BY factory_id, line_id)

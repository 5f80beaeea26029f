-- One row per current reading and sensor, null values included.
SELECT timestamp, factory_id, line_id, produced_qty, scrap_qty,
    unnest(['vibration_mm_s', 'temperature_c', 'pressure_bar']) AS sensor,
    unnest([vibration_mm_s, temperature_c, pressure_bar]) AS value
FROM current_readings

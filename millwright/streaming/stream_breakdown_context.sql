SELECT DISTINCT event_id, start_time, factory_id, line_id, timestamp, vibration_mm_s, temperature_c, pressure_bar
FROM maintenance_events JOIN telemetry USING (factory_id, line_id)
WHERE event_id IS NOT NULL AND upper(reason) LIKE '%UNPLANNED%'
    AND timestamp >= start_time - INTERVAL 2 HOUR AND timestamp < start_time

WITH windowed AS (
    SELECT *, date_trunc('hour', timestamp) - unnest([INTERVAL 0 HOUR, INTERVAL 1 HOUR]) AS window_start
    FROM telemetry
    WHERE timestamp IS NOT NULL AND factory_id IS NOT NULL AND line_id IS NOT NULL
)
SELECT factory_id, line_id, window_start,
    count(*) AS row_count,
    avg(vibration_mm_s) AS avg_vibration_mm_s,
    max(vibration_mm_s) AS max_vibration_mm_s,
    avg(temperature_c) AS avg_temperature_c,
    max(temperature_c) AS max_temperature_c,
    min(pressure_bar) AS min_pressure_bar
FROM windowed
GROUP BY ALL

WITH steps AS (
    SELECT factory_id, line_id,
        lag(timestamp) OVER (PARTITION BY factory_id, line_id ORDER BY timestamp) AS gap_start,
        timestamp AS gap_end
    FROM current_readings
)
SELECT *,
    epoch(gap_end - gap_start) / 60 AS gap_minutes,
    EXISTS (
        SELECT 1 FROM maintenance_events m
        WHERE m.event_id IS NOT NULL AND m.factory_id = steps.factory_id AND m.line_id = steps.line_id
            AND m.start_time < m.end_time AND m.start_time < gap_end AND m.end_time > gap_start
    ) AS overlaps_maintenance
FROM steps
WHERE gap_end > gap_start + INTERVAL 45 MINUTE

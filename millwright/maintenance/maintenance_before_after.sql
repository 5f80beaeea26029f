WITH nearby AS (
    SELECT e.event_id, e.maintenance_type, r.vibration_mm_s, r.oee,
        r.timestamp < e.start_time AS is_before, r.timestamp >= e.end_time AS is_after
    FROM current_events e
    LEFT JOIN current_readings r
        ON r.factory_id = e.factory_id AND r.line_id = e.line_id
        AND r.timestamp >= e.start_time - INTERVAL 4 HOUR AND r.timestamp < e.end_time + INTERVAL 4 HOUR
    WHERE e.factory_id IS NOT NULL AND e.line_id IS NOT NULL AND e.start_time <= e.end_time
)
SELECT event_id, maintenance_type,
    count(*) FILTER (is_before) AS readings_before,
    count(*) FILTER (is_after) AS readings_after,
    avg(vibration_mm_s) FILTER (is_before) AS vibration_before,
    avg(vibration_mm_s) FILTER (is_after) AS vibration_after,
    avg(oee) FILTER (is_before) AS oee_before,
    avg(oee) FILTER (is_after) AS oee_after
FROM nearby
GROUP BY ALL

WITH finished AS (
    SELECT *
    FROM current_events
    WHERE start_time <= end_time
    QUALIFY event_id = max(event_id) OVER (PARTITION BY factory_id, line_id, end_time)
)
SELECT r.timestamp, r.factory_id, r.line_id,
    e.event_id AS last_event_id,
    e.maintenance_type AS last_maintenance_type,
    epoch(r.timestamp - e.end_time) / 3600 AS hours_since,
    coalesce(r.timestamp::DATE > e.next_due_date, false) AS overdue
FROM current_readings r
ASOF LEFT JOIN finished e ON r.factory_id = e.factory_id AND r.line_id = e.line_id AND r.timestamp >= e.end_time

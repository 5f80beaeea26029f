-- The current version of each maintenance event.
SELECT *
FROM maintenance_events
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY received_at DESC, factory_id DESC, line_id DESC, maintenance_type DESC, reason DESC, start_time DESC,
        end_time DESC, downtime_min DESC, technician_id DESC, parts_used DESC, cost_eur DESC, outcome DESC,
        next_due_date DESC
) = 1

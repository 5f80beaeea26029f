WITH placed AS (
    SELECT *, max(start_time::DATE) OVER () AS report_date
    FROM current_events
    WHERE factory_id IS NOT NULL AND line_id IS NOT NULL AND maintenance_type IS NOT NULL AND start_time IS NOT NULL
),
followed AS (
    SELECT *,
        (
            SELECT min(n.start_time)::DATE FROM placed n
            WHERE n.factory_id = e.factory_id AND n.line_id = e.line_id AND n.maintenance_type = e.maintenance_type
                AND n.start_time > e.start_time
        ) AS followed_on
    FROM placed e
    WHERE next_due_date IS NOT NULL
)
SELECT event_id, factory_id, line_id, maintenance_type, next_due_date, followed_on,
    CASE
        WHEN followed_on <= next_due_date THEN 'on_time'
        WHEN followed_on > next_due_date THEN 'late'
        WHEN next_due_date < report_date THEN 'overdue'
        ELSE 'pending'
    END AS status,
    CASE status
        WHEN 'late' THEN followed_on - next_due_date
        WHEN 'overdue' THEN report_date - next_due_date
        ELSE 0
    END::INTEGER AS days_late
FROM followed

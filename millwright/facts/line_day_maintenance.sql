WITH days AS (
    SELECT start_time::DATE AS date, factory_id, line_id,
        coalesce(sum(downtime_min), 0)::BIGINT AS total_downtime_min,
        count(*) AS maintenance_events,
        coalesce(sum(cost_eur), 0) AS total_maintenance_cost_eur
    FROM maintenance_events
    WHERE event_id IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    EXISTS (
        SELECT 1 FROM telemetry t
        WHERE t.timestamp::DATE = days.date AND t.factory_id = days.factory_id AND t.line_id = days.line_id
    ) AS in_fact_table
FROM days

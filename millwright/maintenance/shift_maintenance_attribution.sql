WITH charged AS (
    SELECT e.event_id, e.start_time, e.factory_id, e.line_id, e.downtime_min, e.cost_eur,
        arg_max(r.shift, r.timestamp) AS shift
    FROM current_events e
    LEFT JOIN current_readings r
        ON r.factory_id = e.factory_id AND r.line_id = e.line_id AND r.shift IS NOT NULL
        AND r.timestamp BETWEEN e.start_time - INTERVAL 8 HOUR AND e.start_time
    GROUP BY ALL
)
SELECT start_time::DATE AS date, factory_id, line_id, shift,
    coalesce(sum(downtime_min), 0)::BIGINT AS total_downtime_min,
    count(*) AS maintenance_events,
    coalesce(sum(cost_eur), 0) AS total_maintenance_cost_eur
FROM charged
GROUP BY ALL

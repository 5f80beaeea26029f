SELECT round(sum(cost_eur::DECIMAL(30, 8)) FILTER (cost_eur >= 0), 2)::DOUBLE AS total_maintenance_cost_eur,
    (sum(downtime_min) FILTER (downtime_min >= 0))::BIGINT AS total_downtime_minutes,
    count(*) AS total_maintenance_events,
    count(*) FILTER (reason = 'Unplanned Breakdown') AS unplanned_breakdowns,
    round(100 * total_downtime_minutes / count(*) FILTER (downtime_min >= 0)) / 100 AS avg_downtime_minutes_per_event
FROM maintenance_events

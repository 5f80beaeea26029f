SELECT ['factory_type', 'factory', 'type', 'all'][grouping(factory_id, maintenance_type) + 1] AS level,
    factory_id, maintenance_type,
    round(sum(cost_eur::DECIMAL(30, 8)), 2)::DOUBLE AS total_maintenance_cost_eur,
    sum(downtime_min)::BIGINT AS total_downtime_minutes,
    count(event_id) AS total_maintenance_events,
    count(*) FILTER (upper(reason) LIKE '%UNPLANNED%') AS unplanned_breakdowns,
    round(100 * sum(downtime_min) / count(*)) / 100 AS avg_downtime_minutes,
    median(downtime_min::DOUBLE) AS median_downtime_minutes,
    round(stddev_samp(downtime_min), 2) AS downtime_stddev_minutes
FROM maintenance_events
WHERE cost_eur >= 0 AND downtime_min >= 0
GROUP BY CUBE (factory_id, maintenance_type)
HAVING count(*) > 0

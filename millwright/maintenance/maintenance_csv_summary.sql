WITH bookings AS MATERIALIZED (
    SELECT cells[1] AS event_id, cells[5] AS reason,
        try_cast(cells[8] AS INTEGER) AS downtime_min, try_cast(cells[11] AS DOUBLE) AS cost_eur
    FROM judged_lines
    WHERE feed = 'maintenance' AND is_data
)
SELECT
    round(sum(cost_eur::DECIMAL(30, 8)), 2)::DOUBLE AS total_maintenance_cost_eur,
    sum(downtime_min)::BIGINT AS total_downtime_minutes,
    count(event_id) AS total_maintenance_events,
    count(*) FILTER (upper(reason) LIKE '%UNPLANNED%') AS unplanned_breakdowns,
    round(100 * sum(downtime_min) / count(*)) / 100 AS avg_downtime_minutes,
    median(downtime_min::DOUBLE) AS median_downtime_minutes,
    round(stddev_samp(downtime_min), 2) AS downtime_stddev_minutes
FROM bookings
WHERE cost_eur >= 0 AND downtime_min >= 0

WITH gaps AS (
    SELECT *, nullif(epoch(start_time - lag(start_time) OVER line), 0) / 3600 AS gap_hours
    FROM current_breakdowns
    WINDOW line AS (PARTITION BY factory_id, line_id ORDER BY start_time)
)
SELECT factory_id, line_id,
    count(*) AS breakdowns,
    avg(gap_hours) AS mtbf_hours,
    max(gap_hours) AS longest_gap_hours,
    avg(downtime_min) FILTER (downtime_min >= 0) AS mttr_minutes,
    coalesce(sum(cost_eur) FILTER (cost_eur >= 0), 0) AS breakdown_cost_eur
FROM gaps
GROUP BY ALL

WITH facts AS (
    SELECT *,
        date_trunc('week', date)::DATE AS week_start,
        row_number() OVER (PARTITION BY date, factory_id, line_id) = 1 AS once,
        CASE WHEN total_produced > 0 THEN total_produced END AS weight
    FROM shift_facts
)
SELECT
    CASE grouping(week_start, factory_id, line_id)
        WHEN 0 THEN 'line_week' WHEN 1 THEN 'factory_week' WHEN 3 THEN 'week' ELSE 'all'
    END AS level,
    week_start, factory_id, line_id,
    coalesce(sum(total_produced), 0)::BIGINT AS total_produced,
    coalesce(sum(total_scrap), 0)::BIGINT AS total_scrap,
    coalesce(sum(total_defects), 0)::BIGINT AS total_defects,
    CASE WHEN sum(total_produced) > 0 THEN coalesce(sum(total_scrap), 0) / sum(total_produced) ELSE 0 END AS scrap_rate,
    sum(avg_oee * weight) / sum(weight) AS weighted_oee,
    (sum(total_downtime_min) FILTER (once))::BIGINT AS total_downtime_min,
    (sum(maintenance_events) FILTER (once))::BIGINT AS maintenance_events,
    sum(total_maintenance_cost_eur) FILTER (once) AS total_maintenance_cost_eur
FROM facts
GROUP BY ROLLUP (week_start, factory_id, line_id)
HAVING count(*) > 0

WITH recent AS (
    SELECT *, row_number() OVER (PARTITION BY date, factory_id, line_id) = 1 AS once
    FROM shift_facts
    QUALIFY date > max(date) OVER () - 7
)
SELECT factory_id, line_id,
    count(DISTINCT date) AS days,
    count(*) AS shifts,
    coalesce(sum(total_produced), 0)::BIGINT AS total_produced,
    coalesce(sum(total_scrap), 0)::BIGINT AS total_scrap,
    CASE WHEN sum(total_produced) > 0 THEN coalesce(sum(total_scrap), 0) / sum(total_produced) ELSE 0 END AS scrap_rate,
    avg(efficiency_score) AS mean_efficiency,
    (sum(total_downtime_min) FILTER (once))::BIGINT AS total_downtime_min,
    (sum(maintenance_events) FILTER (once))::BIGINT AS maintenance_events,
    sum(total_maintenance_cost_eur) FILTER (once) AS total_maintenance_cost_eur
FROM recent
GROUP BY factory_id, line_id

SELECT start_time::DATE AS date, factory_id,
    count(*) AS events,
    count(*) FILTER (end_time IS NULL) AS open_events,
    count(*) FILTER (upper(reason) LIKE '%UNPLANNED%') AS unplanned_breakdowns,
    coalesce(sum(downtime_min) FILTER (downtime_min >= 0), 0)::BIGINT AS total_downtime_min,
    coalesce(sum(cost_eur) FILTER (cost_eur >= 0), 0) AS total_cost_eur
FROM current_events
GROUP BY ALL

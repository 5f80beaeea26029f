SELECT (timestamp - INTERVAL 6 HOUR)::DATE AS production_date, factory_id, line_id, shift,
    count(*) AS readings,
    min(timestamp) AS first_reading,
    max(timestamp) AS last_reading,
    sum(planned_qty)::BIGINT AS total_planned,
    sum(produced_qty)::BIGINT AS total_produced,
    sum(scrap_qty)::BIGINT AS total_scrap,
    CASE WHEN total_planned > 0 THEN total_produced / total_planned END AS plan_attainment,
    avg(coalesce(oee, 0)) AS avg_oee
FROM current_readings
GROUP BY production_date, factory_id, line_id, shift

SELECT order_id,
    any_value(product_id ORDER BY timestamp DESC, factory_id DESC, line_id DESC) AS product_id,
    min(timestamp) AS first_reading,
    max(timestamp) AS last_reading,
    count(DISTINCT (factory_id, line_id)) AS lines,
    count(DISTINCT operator_id) AS operators,
    coalesce(sum(planned_qty), 0)::BIGINT AS planned,
    coalesce(sum(produced_qty), 0)::BIGINT AS produced,
    coalesce(sum(scrap_qty), 0)::BIGINT AS scrap,
    CASE WHEN planned > 0 THEN (produced - scrap) / planned END AS attainment,
    any_value(workorder_status ORDER BY timestamp DESC, factory_id DESC, line_id DESC) AS workorder_status
FROM current_readings
WHERE order_id IS NOT NULL
GROUP BY order_id

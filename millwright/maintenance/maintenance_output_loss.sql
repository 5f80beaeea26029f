SELECT e.event_id, e.factory_id, e.line_id,
    count(r.timestamp) AS readings,
    count(DISTINCT r.order_id) AS orders,
    coalesce(sum(r.planned_qty), 0)::BIGINT AS planned,
    coalesce(sum(r.produced_qty), 0)::BIGINT AS produced,
    greatest(planned - produced, 0) AS lost_units
FROM current_events e
LEFT JOIN current_readings r
    ON r.factory_id = e.factory_id AND r.line_id = e.line_id
    AND r.timestamp < e.end_time AND r.timestamp + INTERVAL 30 MINUTE > e.start_time
WHERE e.factory_id IS NOT NULL AND e.line_id IS NOT NULL AND e.start_time < e.end_time
GROUP BY e.event_id, e.factory_id, e.line_id

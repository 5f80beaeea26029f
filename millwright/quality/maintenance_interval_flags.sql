SELECT event_id, received_at, start_time, end_time, downtime_min,
    (epoch_us(end_time) - epoch_us(start_time)) // 60000000 AS elapsed_min,
    start_time IS NULL AS missing_start,
    coalesce(end_time < start_time, false) AS inverted_interval,
    coalesce(elapsed_min <> downtime_min, false) AS downtime_mismatch,
    coalesce(downtime_min < 0 OR cost_eur < 0, false) AS negative_amount
FROM maintenance_events
WHERE event_id IS NOT NULL

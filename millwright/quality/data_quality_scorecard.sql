WITH delivered AS (
    SELECT received_at::DATE AS received_date, factory_id,
        count(*) AS delivered,
        count(*) FILTER (timestamp IS NULL OR factory_id IS NULL OR line_id IS NULL) AS null_key
    FROM telemetry
    GROUP BY ALL
),
survivors AS (
    SELECT r.received_at::DATE AS received_date, f.*
    FROM current_readings r JOIN reading_quality_flags f USING (timestamp, factory_id, line_id)
)
SELECT d.received_date, d.factory_id, d.delivered, d.null_key,
    d.delivered - d.null_key - count(s.timestamp) AS superseded,
    count(*) FILTER (s.is_high_performance) AS high_performance,
    count(*) FILTER (s.oee_mismatch) AS oee_mismatch,
    count(*) FILTER (s.negative_quantity) AS negative_quantity,
    count(*) FILTER (NOT (s.is_high_performance OR s.oee_mismatch OR s.negative_quantity)) AS passed,
    passed / d.delivered AS pass_rate
FROM delivered d LEFT JOIN survivors s USING (received_date, factory_id)
GROUP BY d.received_date, d.factory_id, d.delivered, d.null_key

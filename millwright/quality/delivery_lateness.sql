WITH arrivals AS (
    SELECT timestamp, factory_id, line_id, min(received_at) AS arrival
    FROM telemetry
    WHERE timestamp IS NOT NULL AND factory_id IS NOT NULL AND line_id IS NOT NULL
    GROUP BY ALL
),
delays AS (
    SELECT factory_id,
        (epoch_us(arrival) - epoch_us(timestamp)) // 1000000 AS delay,
        min(arrival) OVER (PARTITION BY factory_id, line_id ORDER BY timestamp DESC) < arrival AS overtaken
    FROM arrivals
)
SELECT factory_id,
    count(*) AS readings,
    list(delay ORDER BY delay)[ceil(0.5 * count(*))::BIGINT] AS p50_delay_s,
    list(delay ORDER BY delay)[ceil(0.99 * count(*))::BIGINT] AS p99_delay_s,
    max(delay) AS max_delay_s,
    count(*) FILTER (delay > 7200) AS late_readings,
    count(*) FILTER (overtaken) AS out_of_order
FROM delays
GROUP BY factory_id

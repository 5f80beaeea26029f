WITH steps AS (
    SELECT *, lag(product_id) OVER (PARTITION BY factory_id, line_id ORDER BY timestamp) AS previous
    FROM current_readings
    WHERE product_id IS NOT NULL
),
numbered AS (
    SELECT *, count_if(product_id <> previous) OVER (PARTITION BY factory_id, line_id ORDER BY timestamp) AS run
    FROM steps
)
SELECT factory_id, line_id,
    min(timestamp) AS changed_at,
    arg_min(previous, timestamp) AS from_product,
    product_id AS to_product,
    count(*) AS run_readings,
    epoch(min(timestamp) FILTER (oee >= 0.75) - changed_at) / 60 AS recovery_minutes
FROM numbered
WHERE run > 0
GROUP BY factory_id, line_id, run, product_id

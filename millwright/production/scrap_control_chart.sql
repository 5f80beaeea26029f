WITH days AS (
    SELECT timestamp::DATE AS date, factory_id, line_id, product_id,
        sum(produced_qty)::BIGINT AS produced, sum(scrap_qty)::BIGINT AS scrap
    FROM current_readings
    WHERE product_id IS NOT NULL AND produced_qty > 0 AND scrap_qty BETWEEN 0 AND produced_qty
    GROUP BY ALL
)
SELECT *,
    scrap / produced AS scrap_rate,
    sum(scrap) OVER product / sum(produced) OVER product AS product_rate,
    product_rate + 3 * sqrt(product_rate * (1 - product_rate) / produced) AS upper_limit,
    scrap_rate > upper_limit AS out_of_control
FROM days
WINDOW product AS (PARTITION BY product_id)

WITH factories AS (
    SELECT product_id, factory_id,
        sum(produced_qty - scrap_qty)::BIGINT AS good_units,
        sum(energy_kwh) AS total_kwh,
        coalesce(sum(energy_kwh) FILTER (produced_qty = 0), 0) AS idle_kwh
    FROM current_readings
    WHERE product_id IS NOT NULL AND energy_kwh >= 0 AND scrap_qty BETWEEN 0 AND produced_qty
    GROUP BY ALL
)
SELECT *,
    total_kwh / nullif(good_units, 0) AS kwh_per_unit,
    sum(total_kwh) OVER product / nullif(sum(good_units) OVER product, 0) AS product_kwh_per_unit
FROM factories
WINDOW product AS (PARTITION BY product_id)

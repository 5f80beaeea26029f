WITH kept AS (
    SELECT *, sum(scrap_qty) OVER product / sum(produced_qty) OVER product AS product_rate
    FROM current_readings
    WHERE product_id IS NOT NULL AND produced_qty > 0 AND scrap_qty >= 0
    WINDOW product AS (PARTITION BY product_id)
)
SELECT operator_id, skill_level, team,
    count(*) AS readings,
    sum(produced_qty)::BIGINT AS produced,
    sum(scrap_qty)::BIGINT AS scrap,
    sum(produced_qty * product_rate) AS expected_scrap,
    scrap / nullif(expected_scrap, 0) AS scrap_index
FROM kept LEFT JOIN current_roster USING (operator_id)
WHERE operator_id IS NOT NULL
GROUP BY operator_id, skill_level, team

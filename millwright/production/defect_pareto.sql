WITH types AS (
    SELECT product_id, defect_type, sum(defects_count)::BIGINT AS defects
    FROM current_readings
    WHERE product_id IS NOT NULL AND defects_count > 0
    GROUP BY ALL
)
SELECT product_id, (row_number() OVER ranking)::INTEGER AS position, defect_type, defects,
    defects / sum(defects) OVER product AS share,
    sum(defects) OVER ranking / sum(defects) OVER product AS cumulative_share,
    (sum(defects) OVER ranking - defects) * 5 < sum(defects) OVER product * 4 AS is_major
FROM types
WINDOW product AS (PARTITION BY product_id),
    ranking AS (PARTITION BY product_id ORDER BY defects DESC, defect_type NULLS LAST)

WITH products AS (
    SELECT timestamp, factory_id, line_id, oee,
        availability * performance * quality AS product,
        lag(availability * performance * quality) OVER (PARTITION BY factory_id, line_id ORDER BY timestamp) AS previous
    FROM current_readings
),
classed AS (
    SELECT *,
        CASE
            WHEN abs(oee - product) <= 0.01 THEN NULL
            WHEN oee = 1 AND product > 1 THEN 'capped'
            WHEN abs(oee - previous) <= 0.01 THEN 'lagged'
            ELSE 'unexplained'
        END AS cause
    FROM products
    WHERE oee IS NOT NULL AND product IS NOT NULL
)
SELECT timestamp::DATE AS date, factory_id, line_id,
    count(*) AS compared,
    count(cause) AS mismatches,
    count(*) FILTER (cause = 'capped') AS capped,
    count(*) FILTER (cause = 'lagged') AS lagged,
    count(*) FILTER (cause = 'unexplained') AS unexplained
FROM classed
GROUP BY ALL

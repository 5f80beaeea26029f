WITH numbered AS (
    SELECT *, count_if(NOT is_high_performance) OVER (PARTITION BY factory_id, line_id ORDER BY timestamp) AS run
    FROM clean_readings
)
SELECT factory_id, line_id,
    min(timestamp) AS run_start,
    max(timestamp) AS run_end,
    count(*) AS readings,
    avg(performance) AS mean_performance,
    max(performance) AS max_performance,
    coalesce(sum(produced_qty), 0)::BIGINT AS produced
FROM numbered
WHERE is_high_performance
GROUP BY factory_id, line_id, run
HAVING count(*) >= 3

WITH changes AS (
    SELECT *,
        value IS DISTINCT FROM lag(value) OVER (PARTITION BY factory_id, line_id, sensor ORDER BY timestamp) AS moved
    FROM sensor_readings
    WHERE value IS NOT NULL
),
numbered AS (
    SELECT *, count_if(moved) OVER (PARTITION BY factory_id, line_id, sensor ORDER BY timestamp) AS run FROM changes
)
SELECT factory_id, line_id, sensor,
    min(timestamp) AS run_start, max(timestamp) AS run_end, count(*) AS readings, max(value) AS stuck_value
FROM numbered
GROUP BY factory_id, line_id, sensor, run
HAVING count(*) >= 6

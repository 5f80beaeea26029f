WITH metrics AS (
    SELECT timestamp::DATE AS date, factory_id, line_id, shift,
        unnest(['oee', 'temperature_c', 'vibration_mm_s', 'pressure_bar']) AS metric,
        unnest([oee, temperature_c, vibration_mm_s, pressure_bar]) AS value
    FROM current_readings
)
SELECT date, factory_id, line_id, shift, metric,
    count(*) AS readings,
    count(*) - count(value) AS missing,
    avg(coalesce(value, 0)) AS avg_null_as_zero,
    avg(value) AS avg_present,
    min(value) AS min_present
FROM metrics
GROUP BY date, factory_id, line_id, shift, metric
HAVING missing > 0

WITH pairs AS (
    SELECT *, scrap_qty / produced_qty AS rate
    FROM sensor_readings
    WHERE produced_qty > 0 AND scrap_qty >= 0 AND value IS NOT NULL
)
SELECT factory_id, line_id, sensor,
    count(*) AS pairs,
    CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT rate) > 1 THEN corr(rate, value) END AS correlation,
    CASE WHEN correlation IS NOT NULL THEN regr_slope(rate, value) END AS slope
FROM pairs
GROUP BY factory_id, line_id, sensor

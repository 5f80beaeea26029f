WITH bins AS (
    SELECT date_trunc('week', timestamp)::DATE AS week_start, factory_id, line_id, sensor,
        floor(value / CASE sensor WHEN 'vibration_mm_s' THEN 0.25 WHEN 'temperature_c' THEN 1 ELSE 0.125 END) AS bin,
        count(*) AS hits
    FROM sensor_readings
    WHERE produced_qty > 0 AND value IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *,
        sum(hits) OVER (PARTITION BY factory_id, line_id, sensor, week_start)::BIGINT AS readings,
        sum(hits) OVER (
            PARTITION BY factory_id, line_id, sensor ORDER BY week_start
            RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING
        )::BIGINT AS readings_before,
        sum(hits) OVER (
            PARTITION BY factory_id, line_id, sensor, bin ORDER BY week_start
            RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING
        ) AS hits_before
    FROM bins
)
SELECT week_start, factory_id, line_id, sensor, readings,
    coalesce(readings_before, 0) AS previous_readings,
    sqrt(round(1 - sum(sqrt(hits / readings * coalesce(hits_before, 0) / readings_before)), 12)) AS distance,
    readings >= 30 AND previous_readings >= 30 AND distance > 0.5 AS has_drifted
FROM compared
GROUP BY week_start, factory_id, line_id, sensor, readings, readings_before

WITH hits AS (
    SELECT factory_id, line_id, timestamp, max(vibration_mm_s) AS vibration
    FROM telemetry
    WHERE timestamp IS NOT NULL AND factory_id IS NOT NULL AND line_id IS NOT NULL AND vibration_mm_s > 4.0
    GROUP BY ALL
),
steps AS (
    SELECT *,
        coalesce(timestamp > lag(timestamp) OVER line + INTERVAL 45 MINUTE, true) AS opens
    FROM hits
    WINDOW line AS (PARTITION BY factory_id, line_id ORDER BY timestamp)
),
numbered AS (SELECT *, count_if(opens) OVER (PARTITION BY factory_id, line_id ORDER BY timestamp) AS spell FROM steps)
SELECT factory_id, line_id,
    min(timestamp) AS alert_start, max(timestamp) AS alert_end, count(*) AS hits, max(vibration) AS peak_vibration
FROM numbered
GROUP BY factory_id, line_id, spell
HAVING count(*) >= 3

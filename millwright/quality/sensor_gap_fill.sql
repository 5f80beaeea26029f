WITH cells AS (SELECT * FROM sensor_readings),
measured AS (SELECT * FROM cells WHERE value IS NOT NULL),
neighbours AS (
    SELECT m.timestamp, m.factory_id, m.line_id, m.sensor,
        CASE WHEN b.timestamp >= m.timestamp - INTERVAL 3 HOUR THEN b.value END AS earlier,
        CASE WHEN a.timestamp <= m.timestamp + INTERVAL 3 HOUR THEN a.value END AS later,
        epoch(m.timestamp - b.timestamp) / epoch(a.timestamp - b.timestamp) AS progress
    FROM cells m
    ASOF LEFT JOIN measured b
        ON m.factory_id = b.factory_id AND m.line_id = b.line_id AND m.sensor = b.sensor AND m.timestamp > b.timestamp
    ASOF LEFT JOIN measured a
        ON m.factory_id = a.factory_id AND m.line_id = a.line_id AND m.sensor = a.sensor AND m.timestamp < a.timestamp
    WHERE m.value IS NULL
)
SELECT timestamp, factory_id, line_id, sensor,
    coalesce(earlier + (later - earlier) * progress, earlier) AS filled_value,
    CASE WHEN earlier IS NULL THEN 'none' WHEN later IS NULL THEN 'carried' ELSE 'interpolated' END AS method
FROM neighbours

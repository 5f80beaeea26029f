WITH breakdowns AS (SELECT * FROM current_breakdowns),
jobs AS (
    SELECT technician_id,
        epoch(end_time - start_time) / 60 AS repair_min,
        EXISTS (
            SELECT 1 FROM breakdowns n
            WHERE n.factory_id = r.factory_id AND n.line_id = r.line_id
                AND n.start_time > r.end_time AND n.start_time <= r.end_time + INTERVAL 24 HOUR
        ) AS failed
    FROM breakdowns r
    WHERE technician_id IS NOT NULL AND end_time >= start_time
)
SELECT technician_id,
    count(*) AS repairs,
    count(*) FILTER (failed) AS failed_repairs,
    (repairs - failed_repairs) / repairs AS fix_rate,
    median(repair_min) AS median_repair_min
FROM jobs
GROUP BY technician_id

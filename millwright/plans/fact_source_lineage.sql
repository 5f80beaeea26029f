WITH loaded AS (
    SELECT timestamp::DATE AS date, factory_id, line_id, shift, source_file, 0 AS used, 0 AS produced
    FROM load_telemetry_csv
    UNION ALL
    SELECT timestamp::DATE, factory_id, line_id, shift, source_file, 1, produced_qty
    FROM newest_file_readings
    JOIN (SELECT timestamp, factory_id, line_id, max(source_file) AS source_file FROM load_telemetry_csv GROUP BY ALL)
        USING (timestamp, factory_id, line_id)
),
fact_rows AS (SELECT DISTINCT date, factory_id, line_id, shift FROM loaded WHERE used = 1)
SELECT f.*, 'telemetry' AS feed, source_file, count(*) FILTER (used = 0) AS rows_loaded, sum(used)::BIGINT AS rows_used,
    coalesce(sum(produced), 0)::BIGINT AS produced, 0::DOUBLE AS maintenance_cost_eur
FROM fact_rows f JOIN loaded l
    ON l.date = f.date AND l.factory_id = f.factory_id AND l.line_id = f.line_id
    AND l.shift IS NOT DISTINCT FROM f.shift
GROUP BY ALL
UNION ALL
SELECT f.*, 'maintenance', source_file, count(*), count(*), 0, coalesce(sum(cost_eur), 0)
FROM fact_rows f JOIN load_maintenance_csv m
    ON m.start_time::DATE = f.date AND m.factory_id = f.factory_id AND m.line_id = f.line_id
GROUP BY ALL

WITH survivors AS (SELECT * FROM current_readings),
keyed AS (SELECT * FROM telemetry WHERE timestamp IS NOT NULL AND factory_id IS NOT NULL AND line_id IS NOT NULL)
SELECT 'telemetry_keys' AS stage, count(*) AS rows_in, (SELECT count(*) FROM keyed) AS rows_out, 0 AS rows_flagged
FROM telemetry
UNION ALL SELECT 'maintenance_keys', count(*), count(event_id), 0 FROM maintenance_events
UNION ALL SELECT 'roster_keys', count(*), count(operator_id), 0 FROM operator_roster
UNION ALL SELECT 'dedup', (SELECT count(*) FROM keyed), count(*), 0 FROM survivors
UNION ALL SELECT 'oee', count(*), count(*), count(*) FILTER (performance > 1.2) FROM survivors
UNION ALL SELECT 'facts', count(*), count(DISTINCT (timestamp::DATE, factory_id, line_id, shift)), 0 FROM survivors

WITH states AS (
    SELECT *, coalesce(upper(trim(machine_state, ' ')) IN ('DOWN', 'SERVICE'), false) AS stopped FROM current_readings
),
changes AS (
    SELECT *,
        coalesce(timestamp > lag(timestamp) OVER line + INTERVAL 45 MINUTE OR stopped <> lag(stopped) OVER line, true)
            AS opens
    FROM states
    WINDOW line AS (PARTITION BY factory_id, line_id ORDER BY timestamp)
),
numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY factory_id, line_id ORDER BY timestamp) AS spell FROM changes
),
stoppages AS (
    SELECT factory_id, line_id,
        min(timestamp) AS stop_start,
        max(timestamp) + INTERVAL 30 MINUTE AS stop_end,
        count(*) AS readings,
        sum(greatest(coalesce(planned_qty, 0)::BIGINT - coalesce(produced_qty, 0), 0))::BIGINT AS lost_units
    FROM numbered
    WHERE stopped
    GROUP BY factory_id, line_id, spell
)
SELECT *
FROM stoppages s
WHERE NOT EXISTS (
    SELECT 1 FROM current_events e
    WHERE e.factory_id = s.factory_id AND e.line_id = s.line_id
        AND e.start_time < s.stop_end
        AND s.stop_start
            < if(e.end_time > e.start_time, e.end_time, e.start_time + to_minutes(greatest(downtime_min, 30)))
)

WITH changes AS (
    SELECT *,
        coalesce(timestamp > lag(timestamp) OVER line + INTERVAL 45 MINUTE, true)
            OR machine_state IS DISTINCT FROM lag(machine_state) OVER line AS opens
    FROM current_readings
    WINDOW line AS (PARTITION BY factory_id, line_id ORDER BY timestamp)
),
numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY factory_id, line_id ORDER BY timestamp) AS episode FROM changes
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY factory_id, line_id, episode, downtime_reason) AS mentions FROM numbered
)
SELECT factory_id, line_id,
    min(timestamp) AS episode_start,
    max(timestamp) AS episode_end,
    machine_state,
    count(*) AS readings,
    coalesce(sum(produced_qty), 0)::BIGINT AS produced,
    any_value(downtime_reason ORDER BY mentions DESC, downtime_reason) AS main_reason
FROM counted
GROUP BY factory_id, line_id, episode, machine_state

WITH reasons AS (
    SELECT factory_id, downtime_reason,
        sum(planned_qty - produced_qty)::BIGINT AS lost_units,
        count(*) AS readings,
        count(DISTINCT line_id) AS lines
    FROM current_readings
    WHERE produced_qty >= 0 AND planned_qty > produced_qty
    GROUP BY ALL
),
shares AS (SELECT *, lost_units / sum(lost_units) OVER (PARTITION BY factory_id) AS loss_share FROM reasons)
SELECT factory_id,
    (row_number() OVER (PARTITION BY factory_id ORDER BY lost_units DESC, downtime_reason))::INTEGER AS position,
    downtime_reason, lost_units, readings, lines, loss_share
FROM shares
WHERE downtime_reason IS NOT NULL
QUALIFY position <= 10

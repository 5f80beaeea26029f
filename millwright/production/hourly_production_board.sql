WITH readings AS (SELECT * FROM clean_readings),
grid AS (SELECT *, unnest(range(24))::INTEGER AS hour FROM (SELECT DISTINCT date, factory_id, line_id FROM readings)),
hours AS (
    SELECT date, factory_id, line_id, hour,
        count(timestamp) AS readings,
        coalesce(sum(planned_qty), 0)::BIGINT AS planned,
        coalesce(sum(produced_qty), 0)::BIGINT AS produced
    FROM grid LEFT JOIN readings USING (date, factory_id, line_id, hour)
    GROUP BY ALL
)
SELECT *,
    (sum(planned) OVER so_far)::BIGINT AS cumulative_planned,
    (sum(produced) OVER so_far)::BIGINT AS cumulative_produced,
    cumulative_produced < cumulative_planned AS behind_plan
FROM hours
WINDOW so_far AS (PARTITION BY date, factory_id, line_id ORDER BY hour)

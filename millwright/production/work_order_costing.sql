WITH costs AS (
    SELECT factory_id, line_id, start_time::DATE AS day, sum(cost_eur) AS cost
    FROM current_events WHERE cost_eur >= 0 GROUP BY ALL
),
priced AS (
    SELECT r.factory_id, line_id, order_id, timestamp::DATE AS day,
        coalesce(produced_qty, 0)::BIGINT - coalesce(scrap_qty, 0) AS good,
        CASE WHEN hourly_rate_eur >= 0 THEN hourly_rate_eur END / 2
            / count(*) OVER (PARTITION BY operator_id, time_bucket(INTERVAL 30 MINUTE, timestamp)) AS labour,
        count(*) OVER (PARTITION BY r.factory_id, line_id, timestamp::DATE) AS of_day
    FROM current_readings r LEFT JOIN current_roster USING (operator_id)
)
SELECT factory_id, order_id,
    count(of_day) AS readings,
    count(of_day) - count(labour) AS unpriced_readings,
    coalesce(sum(good), 0)::BIGINT AS good_units,
    coalesce(sum(labour), 0) AS labour_cost_eur,
    coalesce(sum(cost / coalesce(of_day, 1)), 0) AS maintenance_cost_eur,
    CASE WHEN good_units > 0 THEN (labour_cost_eur + maintenance_cost_eur) / good_units END AS cost_per_good_unit_eur
FROM priced FULL JOIN costs USING (factory_id, line_id, day)
GROUP BY factory_id, order_id

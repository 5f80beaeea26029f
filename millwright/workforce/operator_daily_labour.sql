WITH slots AS (
    SELECT operator_id, time_bucket(INTERVAL 30 MINUTE, timestamp) AS slot,
        count(DISTINCT (factory_id, line_id)) AS lines
    FROM current_readings
    WHERE operator_id IS NOT NULL
    GROUP BY ALL
)
SELECT operator_id, slot::DATE AS date,
    count(*) / 2 AS hours,
    count(*) FILTER (lines > 1) / 2 AS double_booked_hours,
    hours * hourly_rate_eur AS labour_cost_eur,
    coalesce(hours > 8 AND NOT overtime_eligible, false) AS unapproved_overtime
FROM slots LEFT JOIN current_roster USING (operator_id)
GROUP BY operator_id, date, hourly_rate_eur, overtime_eligible

WITH delivered AS (
    SELECT timestamp::DATE AS date, received_at FROM current_readings
    UNION ALL
    SELECT start_time::DATE, received_at FROM maintenance_events WHERE event_id IS NOT NULL
),
runs AS (
    SELECT date,
        max(CASE WHEN received_at < '2026-03-02' THEN 1 WHEN received_at < '2026-03-09' THEN 2 ELSE 3 END) AS last_run
    FROM delivered
    GROUP BY date
)
SELECT * FROM shift_facts JOIN runs USING (date)

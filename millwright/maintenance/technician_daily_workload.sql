WITH dated AS (
    SELECT *, unnest(range(start_time::DATE::TIMESTAMP, end_time, INTERVAL 1 DAY)) AS day_start
    FROM current_events
    WHERE technician_id IS NOT NULL AND start_time < end_time
),
pieces AS (
    SELECT day_start::DATE AS date, technician_id,
        greatest(start_time, day_start) AS since,
        least(end_time, day_start + INTERVAL 1 DAY) AS until,
        count(*) OVER (PARTITION BY day_start, technician_id) AS jobs
    FROM dated
),
instants AS (SELECT DISTINCT date, technician_id, jobs, unnest([since, until]) AS instant FROM pieces),
steps AS (
    SELECT *,
        epoch(lead(instant) OVER (PARTITION BY date, technician_id ORDER BY instant) - instant) / 60 AS minutes,
        (
            SELECT count(*) FROM pieces p
            WHERE p.date = i.date AND p.technician_id = i.technician_id AND p.since <= i.instant AND i.instant < p.until
        ) AS running
    FROM instants i
)
SELECT date, technician_id, jobs,
    max(running) AS peak_jobs,
    sum(minutes) FILTER (running > 0) AS busy_minutes,
    coalesce(sum(minutes) FILTER (running > 1), 0) AS double_booked_minutes
FROM steps
GROUP BY ALL

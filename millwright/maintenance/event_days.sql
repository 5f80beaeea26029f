-- Each event with a proper interval, cut at midnight.
WITH dated AS (
    SELECT *, unnest(range(start_time::DATE::TIMESTAMP, end_time, INTERVAL 1 DAY)) AS day_start
    FROM current_events
    WHERE factory_id IS NOT NULL AND start_time < end_time
)
SELECT day_start::DATE AS date, factory_id, line_id,
    coalesce(upper(reason) LIKE '%UNPLANNED%', false) AS unplanned,
    greatest(start_time, day_start) AS since,
    least(end_time, day_start + INTERVAL 1 DAY) AS until
FROM dated

-- Unplanned events that can be placed on a line and in time.
SELECT *
FROM current_events
WHERE factory_id IS NOT NULL AND line_id IS NOT NULL AND start_time IS NOT NULL AND upper(reason) LIKE '%UNPLANNED%'

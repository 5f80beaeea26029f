WITH entries AS (
    SELECT *, upper(trim(unnest(string_split(parts_used, ',')), ' ')) AS part_id FROM current_events
)
SELECT date_trunc('week', start_time)::DATE AS week_start, factory_id, part_id,
    count(*) AS units,
    count(DISTINCT event_id) AS events,
    count(*) FILTER (upper(reason) LIKE '%UNPLANNED%') AS breakdown_units
FROM entries
WHERE part_id <> ''
GROUP BY ALL

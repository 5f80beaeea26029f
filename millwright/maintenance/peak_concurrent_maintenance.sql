WITH pieces AS (SELECT * FROM event_days),
instants AS (
    SELECT date, factory_id, s.since AS instant,
        count(*) AS events,
        count(*) FILTER (p.since <= s.since AND p.until > s.since) AS running
    FROM (SELECT DISTINCT date, factory_id, since FROM pieces) s JOIN pieces p USING (date, factory_id)
    GROUP BY ALL
)
SELECT date, factory_id,
    max(events) AS active_events,
    max(running) AS peak_events,
    first(instant ORDER BY running DESC, instant) AS peak_at
FROM instants
GROUP BY ALL

-- In order of start, a piece adds the time that it reaches beyond all earlier pieces.
WITH pieces AS (
    SELECT *,
        max(until) OVER earlier AS covered,
        max(until) FILTER (unplanned) OVER earlier AS covered_unplanned
    FROM event_days
    WHERE line_id IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY date, factory_id, line_id ORDER BY since, until, unplanned
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT date, factory_id, line_id,
    count(*) AS events,
    sum(epoch(until - since)) / 60 AS gross_minutes,
    sum(greatest(epoch(until - greatest(since, covered)), 0)) / 60 AS net_minutes,
    coalesce(sum(greatest(epoch(until - greatest(since, covered_unplanned)), 0)) FILTER (unplanned), 0) / 60
        AS unplanned_minutes
FROM pieces
GROUP BY ALL

WITH dated AS (SELECT *, start_time::DATE AS date FROM current_events WHERE start_time IS NOT NULL),
entries AS (SELECT *, upper(trim(unnest(string_split(parts_used, ',')), ' ')) AS part_id FROM dated),
daily AS (
    SELECT factory_id, part_id, date, count(*) AS used
    FROM entries
    WHERE factory_id IS NOT NULL AND part_id <> ''
    GROUP BY ALL
),
gaps AS (
    SELECT factory_id, date, date - lag(date) OVER in_order AS since, lead(date) OVER in_order - date AS until_next
    FROM (SELECT DISTINCT factory_id, date FROM dated)
    WINDOW in_order AS (PARTITION BY factory_id ORDER BY date)
),
active AS (
    SELECT factory_id, sum(CASE WHEN since <= 28 THEN since WHEN until_next <= 28 OR has_parts THEN 1 END) AS days
    FROM gaps LEFT JOIN (SELECT DISTINCT factory_id, date, true AS has_parts FROM daily) USING (factory_id, date)
    GROUP BY factory_id
),
demand AS (
    SELECT factory_id, part_id, days, sum(used)::BIGINT AS units, count(*) AS days_used, sum(used * used) AS squares
    FROM daily JOIN active USING (factory_id)
    GROUP BY ALL
)
SELECT factory_id, part_id, units, days_used,
    units / days AS daily_mean,
    sqrt(squares * days - units * units) / days AS daily_stddev,
    ceil(round(daily_mean * 7 + 1.645 * daily_stddev * sqrt(7), 9))::BIGINT AS reorder_point
FROM demand

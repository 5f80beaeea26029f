WITH operators AS (
    SELECT *, [upper(trim(entry, ' ')) FOR entry IN string_split(certifications, ',') IF trim(entry, ' ') <> ''] AS held
    FROM current_roster
),
asked AS (
    SELECT *, unnest((SELECT list_distinct(flatten(list(held))) FROM operators)) AS certification
    FROM operators
    WHERE factory_id IS NOT NULL AND primary_shift IS NOT NULL
)
SELECT factory_id, primary_shift, certification,
    count(*) AS crew_size,
    count(*) FILTER (list_contains(held, certification)) AS holders,
    holders / crew_size AS coverage
FROM asked
GROUP BY factory_id, primary_shift, certification

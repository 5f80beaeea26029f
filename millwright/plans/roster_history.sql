WITH sightings AS (
    SELECT *, (factory_id, primary_line, primary_shift, skill_level, certifications, team, hourly_rate_eur) AS tracked
    FROM roster_sightings
),
openings AS (
    SELECT *
    FROM sightings
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY operator_id ORDER BY received_at)
)
SELECT operator_id,
    (row_number() OVER history)::INTEGER AS version,
    factory_id, primary_line, primary_shift, skill_level, certifications, team, hourly_rate_eur,
    received_at AS valid_from,
    lead(received_at) OVER history AS valid_to,
    valid_to IS NULL AS is_current
FROM openings
WINDOW history AS (PARTITION BY operator_id ORDER BY received_at)

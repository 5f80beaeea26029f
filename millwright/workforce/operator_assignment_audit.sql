SELECT r.timestamp::DATE AS date, r.factory_id,
    CASE
        WHEN r.operator_id IS NULL THEN 'no_operator'
        WHEN o.operator_id IS NULL THEN 'not_on_roster'
        WHEN o.factory_id <> r.factory_id THEN 'other_factory'
        WHEN o.primary_line <> r.line_id THEN 'other_line'
        WHEN o.primary_shift <> r.shift THEN 'other_shift'
        ELSE 'home'
    END AS status,
    count(*) AS readings,
    count(DISTINCT r.operator_id) AS operators
FROM current_readings r
ASOF LEFT JOIN roster_sightings o ON o.operator_id = r.operator_id AND r.timestamp >= o.received_at
GROUP BY ALL

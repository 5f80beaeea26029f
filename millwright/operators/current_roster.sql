-- The current roster row of each operator.
SELECT *
FROM roster_sightings
QUALIFY received_at = max(received_at) OVER (PARTITION BY operator_id)

SELECT date_trunc('week', timestamp)::DATE AS week_start, factory_id, line_id,
    count(*) AS readings,
    avg(1 - availability) AS availability_loss,
    avg(availability * (1 - performance)) AS performance_loss,
    avg(availability * performance * (1 - quality)) AS quality_loss,
    avg(availability * performance * quality) AS oee_calculated
FROM current_readings
WHERE availability IS NOT NULL AND performance IS NOT NULL AND quality IS NOT NULL
GROUP BY ALL

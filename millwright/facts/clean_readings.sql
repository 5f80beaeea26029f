SELECT *,
    coalesce(availability, 0) * coalesce(performance, 0) * coalesce(quality, 0) AS oee_calculated,
    coalesce(performance > 1.2, false) AS is_high_performance,
    timestamp::DATE AS date,
    hour(timestamp)::INTEGER AS hour,
    (dayofweek(timestamp) + 1)::INTEGER AS day_of_week
FROM current_readings

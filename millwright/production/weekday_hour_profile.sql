SELECT factory_id, day_of_week, hour,
    count(*) AS readings,
    count(DISTINCT date) AS days,
    avg(coalesce(oee, 0)) AS avg_oee,
    coalesce(sum(produced_qty), 0)::BIGINT AS total_produced,
    coalesce(sum(scrap_qty), 0)::BIGINT AS total_scrap,
    CASE WHEN total_produced > 0 THEN total_scrap / total_produced ELSE 0 END AS scrap_rate,
    coalesce(sum(energy_kwh), 0) / days AS energy_kwh_per_day
FROM clean_readings
GROUP BY factory_id, day_of_week, hour

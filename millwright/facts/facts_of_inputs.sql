-- The shift facts of two relations that the surrounding statement defines: fact_readings and fact_bookings.
WITH shifts AS (
    SELECT timestamp::DATE AS date, factory_id, line_id, shift,
        sum(produced_qty)::BIGINT AS total_produced,
        sum(scrap_qty)::BIGINT AS total_scrap,
        sum(defects_count)::BIGINT AS total_defects,
        avg(coalesce(oee, 0)) AS avg_oee,
        avg(coalesce(availability, 0) * coalesce(performance, 0) * coalesce(quality, 0)) AS avg_oee_calculated,
        min(oee) AS min_oee,
        max(oee) AS max_oee,
        avg(coalesce(temperature_c, 0)) AS avg_temperature_c,
        avg(coalesce(vibration_mm_s, 0)) AS avg_vibration_mm_s,
        avg(coalesce(pressure_bar, 0)) AS avg_pressure_bar
    FROM fact_readings
    GROUP BY ALL
),
work AS (
    SELECT start_time::DATE AS date, factory_id, line_id,
        sum(downtime_min) AS downtime, count(*) AS bookings, sum(cost_eur) AS spend
    FROM fact_bookings
    WHERE event_id IS NOT NULL
    GROUP BY ALL
)
SELECT shifts.*,
    coalesce(downtime, 0)::BIGINT AS total_downtime_min,
    coalesce(bookings, 0) AS maintenance_events,
    coalesce(spend, 0) AS total_maintenance_cost_eur,
    CASE WHEN total_produced > 0 THEN total_scrap / total_produced ELSE 0 END AS scrap_rate,
    avg_oee * (1 - scrap_rate) AS efficiency_score
FROM shifts LEFT JOIN work USING (date, factory_id, line_id)

WITH reported AS (
    SELECT *
    FROM telemetry
    WHERE factory_id IS NOT NULL AND line_id IS NOT NULL AND received_at < timestamp::DATE + INTERVAL 30 HOUR
    QUALIFY row_number() OVER (
        PARTITION BY timestamp, factory_id, line_id
        ORDER BY received_at DESC, shift DESC, product_id DESC, order_id DESC, planned_qty DESC, produced_qty DESC,
            scrap_qty DESC, defects_count DESC, defect_type DESC, cycle_time_s DESC, oee DESC, availability DESC,
            performance DESC, quality DESC, machine_state DESC, downtime_reason DESC, maintenance_type DESC,
            maintenance_due_date DESC, vibration_mm_s DESC, temperature_c DESC, pressure_bar DESC, energy_kwh DESC,
            operator_id DESC, workorder_status DESC
    ) = 1
),
sides AS (SELECT *, false AS is_final FROM reported UNION ALL SELECT *, true FROM current_readings)
SELECT timestamp::DATE AS date, factory_id, line_id, shift,
    count(*) FILTER (NOT is_final) AS reported_readings,
    coalesce(sum(produced_qty) FILTER (NOT is_final), 0)::BIGINT AS reported_produced,
    coalesce(sum(scrap_qty) FILTER (NOT is_final), 0)::BIGINT AS reported_scrap,
    count(*) FILTER (is_final) AS final_readings,
    coalesce(sum(produced_qty) FILTER (is_final), 0)::BIGINT AS final_produced,
    coalesce(sum(scrap_qty) FILTER (is_final), 0)::BIGINT AS final_scrap
FROM sides
GROUP BY date, factory_id, line_id, shift
HAVING reported_readings <> final_readings OR reported_produced <> final_produced OR reported_scrap <> final_scrap

-- The current version of each reading.
SELECT *
FROM telemetry
WHERE timestamp IS NOT NULL AND factory_id IS NOT NULL AND line_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY timestamp, factory_id, line_id
    ORDER BY received_at DESC, shift DESC, product_id DESC, order_id DESC, planned_qty DESC, produced_qty DESC,
        scrap_qty DESC, defects_count DESC, defect_type DESC, cycle_time_s DESC, oee DESC, availability DESC,
        performance DESC, quality DESC, machine_state DESC, downtime_reason DESC, maintenance_type DESC,
        maintenance_due_date DESC, vibration_mm_s DESC, temperature_c DESC, pressure_bar DESC, energy_kwh DESC,
        operator_id DESC, workorder_status DESC
) = 1

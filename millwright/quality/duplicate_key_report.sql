SELECT timestamp, factory_id, line_id,
    count(*) AS copies,
    count(DISTINCT (
        shift, product_id, order_id, planned_qty, produced_qty, scrap_qty, defects_count, defect_type, cycle_time_s,
        oee, availability, performance, quality, machine_state, downtime_reason, maintenance_type,
        maintenance_due_date, vibration_mm_s, temperature_c, pressure_bar, energy_kwh, operator_id, workorder_status
    )) AS variants,
    min(received_at) AS first_received_at,
    max(received_at) AS last_received_at,
    -- In a one-element list, null counts as a value.
    concat_ws(',',
        CASE WHEN count(DISTINCT [shift]) > 1 THEN 'shift' END,
        CASE WHEN count(DISTINCT [product_id]) > 1 THEN 'product_id' END,
        CASE WHEN count(DISTINCT [order_id]) > 1 THEN 'order_id' END,
        CASE WHEN count(DISTINCT [planned_qty]) > 1 THEN 'planned_qty' END,
        CASE WHEN count(DISTINCT [produced_qty]) > 1 THEN 'produced_qty' END,
        CASE WHEN count(DISTINCT [scrap_qty]) > 1 THEN 'scrap_qty' END,
        CASE WHEN count(DISTINCT [defects_count]) > 1 THEN 'defects_count' END,
        CASE WHEN count(DISTINCT [defect_type]) > 1 THEN 'defect_type' END,
        CASE WHEN count(DISTINCT [cycle_time_s]) > 1 THEN 'cycle_time_s' END,
        CASE WHEN count(DISTINCT [oee]) > 1 THEN 'oee' END,
        CASE WHEN count(DISTINCT [availability]) > 1 THEN 'availability' END,
        CASE WHEN count(DISTINCT [performance]) > 1 THEN 'performance' END,
        CASE WHEN count(DISTINCT [quality]) > 1 THEN 'quality' END,
        CASE WHEN count(DISTINCT [machine_state]) > 1 THEN 'machine_state' END,
        CASE WHEN count(DISTINCT [downtime_reason]) > 1 THEN 'downtime_reason' END,
        CASE WHEN count(DISTINCT [maintenance_type]) > 1 THEN 'maintenance_type' END,
        CASE WHEN count(DISTINCT [maintenance_due_date]) > 1 THEN 'maintenance_due_date' END,
        CASE WHEN count(DISTINCT [vibration_mm_s]) > 1 THEN 'vibration_mm_s' END,
        CASE WHEN count(DISTINCT [temperature_c]) > 1 THEN 'temperature_c' END,
        CASE WHEN count(DISTINCT [pressure_bar]) > 1 THEN 'pressure_bar' END,
        CASE WHEN count(DISTINCT [energy_kwh]) > 1 THEN 'energy_kwh' END,
        CASE WHEN count(DISTINCT [operator_id]) > 1 THEN 'operator_id' END,
        CASE WHEN count(DISTINCT [workorder_status]) > 1 THEN 'workorder_status' END
    ) AS differing_columns
FROM telemetry
WHERE timestamp IS NOT NULL AND factory_id IS NOT NULL AND line_id IS NOT NULL
GROUP BY timestamp, factory_id, line_id
HAVING count(*) > 1

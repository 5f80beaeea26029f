SELECT
    try_cast(cells[1] AS TIMESTAMP) AS timestamp,
    cells[2] AS factory_id,
    cells[3] AS line_id,
    cells[4] AS shift,
    cells[5] AS product_id,
    cells[6] AS order_id,
    try_cast(cells[7] AS INTEGER) AS planned_qty,
    try_cast(cells[8] AS INTEGER) AS produced_qty,
    try_cast(cells[9] AS INTEGER) AS scrap_qty,
    try_cast(cells[10] AS INTEGER) AS defects_count,
    cells[11] AS defect_type,
    try_cast(cells[12] AS DOUBLE) AS cycle_time_s,
    try_cast(cells[13] AS DOUBLE) AS oee,
    try_cast(cells[14] AS DOUBLE) AS availability,
    try_cast(cells[15] AS DOUBLE) AS performance,
    try_cast(cells[16] AS DOUBLE) AS quality,
    cells[17] AS machine_state,
    cells[18] AS downtime_reason,
    cells[19] AS maintenance_type,
    try_cast(cells[20] AS DATE) AS maintenance_due_date,
    try_cast(cells[21] AS DOUBLE) AS vibration_mm_s,
    try_cast(cells[22] AS DOUBLE) AS temperature_c,
    try_cast(cells[23] AS DOUBLE) AS pressure_bar,
    try_cast(cells[24] AS DOUBLE) AS energy_kwh,
    cells[25] AS operator_id,
    cells[26] AS workorder_status,
    source_file
FROM judged_lines
WHERE feed = 'telemetry' AND is_data AND header_ok AND defect IS NULL

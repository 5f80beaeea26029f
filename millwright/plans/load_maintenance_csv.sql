SELECT
    cells[1] AS event_id,
    cells[2] AS factory_id,
    cells[3] AS line_id,
    cells[4] AS maintenance_type,
    cells[5] AS reason,
    try_cast(cells[6] AS TIMESTAMP) AS start_time,
    try_cast(cells[7] AS TIMESTAMP) AS end_time,
    try_cast(cells[8] AS INTEGER) AS downtime_min,
    cells[9] AS technician_id,
    cells[10] AS parts_used,
    try_cast(cells[11] AS DOUBLE) AS cost_eur,
    cells[12] AS outcome,
    try_cast(cells[13] AS DATE) AS next_due_date,
    source_file
FROM judged_lines
WHERE feed = 'maintenance' AND is_data AND header_ok AND defect IS NULL

SELECT
    cells[1] AS operator_id,
    cells[2] AS name,
    cells[3] AS factory_id,
    cells[4] AS primary_line,
    cells[5] AS primary_shift,
    cells[6] AS skill_level,
    cells[7] AS certifications,
    cells[8] AS team,
    try_cast(cells[9] AS DATE) AS hire_date,
    try_cast(cells[10] AS BOOLEAN) AS overtime_eligible,
    try_cast(cells[11] AS DOUBLE) AS hourly_rate_eur,
    try_cast(cells[12] AS DOUBLE) AS reliability_score,
    source_file
FROM judged_lines
WHERE feed = 'roster' AND is_data AND header_ok AND defect IS NULL

SELECT source_file,
    count(*) AS data_lines,
    count(*) FILTER (NOT header_ok OR defect IN ('cell_count', 'bad_cell')) AS quarantined,
    count(*) FILTER (header_ok AND defect = 'null_key') AS null_key,
    count(*) FILTER (header_ok AND defect IS NULL) AS loaded,
    min(cells[1]::TIMESTAMP) FILTER (header_ok AND defect IS NULL) AS first_reading,
    max(cells[1]::TIMESTAMP) FILTER (header_ok AND defect IS NULL) AS last_reading
FROM judged_lines
WHERE feed = 'telemetry' AND is_data
GROUP BY source_file

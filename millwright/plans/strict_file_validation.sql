SELECT feed, source_file, header_ok,
    count(*) FILTER (is_data) AS data_lines,
    count(*) FILTER (is_data AND defect IN ('cell_count', 'bad_cell')) AS malformed_lines,
    header_ok AND malformed_lines = 0 AS accepted
FROM judged_lines
GROUP BY feed, source_file, header_ok

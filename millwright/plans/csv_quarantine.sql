SELECT feed, source_file, raw_line, CASE WHEN header_ok THEN defect ELSE 'bad_header' END AS reason
FROM judged_lines
WHERE is_data AND (NOT header_ok OR defect IS NOT NULL)

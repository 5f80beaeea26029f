WITH summaries AS (
    SELECT {
        'row_count': count(*),
        'present': count(COLUMNS(*)),
        'distinct_count': count(DISTINCT COLUMNS(*)),
        'kind': typeof(min(COLUMNS(*))),
        'least': min(try_cast(COLUMNS(*)::VARCHAR AS DOUBLE)),
        'greatest': max(try_cast(COLUMNS(*)::VARCHAR AS DOUBLE)),
        'mean': avg(try_cast(COLUMNS(*)::VARCHAR AS DOUBLE)),
        'longest': max(length(COLUMNS(*)::VARCHAR))
    } AS '\0'
    FROM telemetry
)
SELECT column_name, s.row_count, s.row_count - s.present AS null_count, s.distinct_count,
    CASE WHEN s.kind IN ('INTEGER', 'DOUBLE') THEN s.least END AS min_value,
    CASE WHEN s.kind IN ('INTEGER', 'DOUBLE') THEN s.greatest END AS max_value,
    CASE WHEN s.kind IN ('INTEGER', 'DOUBLE') THEN s.mean END AS mean_value,
    CASE WHEN s.kind = 'VARCHAR' THEN s.longest::INTEGER END AS max_length
FROM (UNPIVOT summaries ON COLUMNS(*) INTO NAME column_name VALUE s)

SELECT product_id, defect_type, (sum(count(*)) OVER ())::BIGINT AS total_reports, count(*) AS reports
FROM telemetry
WHERE product_id IS NOT NULL AND defect_type IS NOT NULL
GROUP BY product_id, defect_type
QUALIFY reports * 500 >= total_reports

-- One roster row per operator and export.
SELECT *
FROM operator_roster
WHERE operator_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY operator_id, received_at
    ORDER BY name DESC, factory_id DESC, primary_line DESC, primary_shift DESC, skill_level DESC,
        certifications DESC, team DESC, hire_date DESC, overtime_eligible DESC, hourly_rate_eur DESC,
        reliability_score DESC
) = 1

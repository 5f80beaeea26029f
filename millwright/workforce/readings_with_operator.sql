SELECT r.timestamp, r.factory_id, r.line_id, r.shift, r.operator_id, r.produced_qty,
    o.operator_id IS NOT NULL AS on_roster,
    o.name, o.skill_level, o.certifications, o.team, o.hire_date, o.overtime_eligible, o.hourly_rate_eur,
    o.reliability_score
FROM current_readings r LEFT JOIN current_roster o ON o.operator_id = r.operator_id

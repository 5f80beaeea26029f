SELECT timestamp, factory_id, line_id, oee, oee_calculated,
    coalesce(abs(oee - oee_calculated) > 0.01, false) AS oee_mismatch,
    is_high_performance,
    coalesce(least(planned_qty, produced_qty, scrap_qty, defects_count) < 0, false) AS negative_quantity
FROM clean_readings

SELECT factory_id,
    date_trunc('week', date)::DATE AS week_start,
    (row_number() OVER (
        PARTITION BY factory_id, week_start ORDER BY round(efficiency_score, 9), date, line_id, shift NULLS FIRST
    ))::INTEGER AS position,
    date, line_id, shift, total_produced, total_scrap, efficiency_score
FROM shift_facts
WHERE total_produced > 0 AND total_scrap IS NOT NULL
QUALIFY position <= 5

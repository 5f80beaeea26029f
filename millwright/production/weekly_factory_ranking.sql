WITH weekly AS (
    SELECT date_trunc('week', timestamp)::DATE AS week_start, factory_id,
        count(DISTINCT line_id) AS lines,
        coalesce(sum(produced_qty), 0)::BIGINT AS total_produced,
        avg(coalesce(oee, 0)) AS avg_oee,
        CASE WHEN total_produced > 0 THEN coalesce(sum(scrap_qty), 0) / total_produced ELSE 0 END AS scrap_rate,
        avg_oee * (1 - scrap_rate) AS efficiency_score
    FROM current_readings
    GROUP BY week_start, factory_id
),
ranked AS (
    SELECT *, (rank() OVER (PARTITION BY week_start ORDER BY round(efficiency_score, 9) DESC))::INTEGER AS week_rank
    FROM weekly
)
SELECT this.*, earlier.week_rank AS previous_rank
FROM ranked this
LEFT JOIN ranked earlier ON earlier.factory_id = this.factory_id AND earlier.week_start = this.week_start - 7

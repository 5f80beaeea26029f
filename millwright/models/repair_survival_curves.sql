WITH breakdowns AS (SELECT * FROM current_breakdowns),
repairs AS (
    SELECT outcome, end_time,
        (
            SELECT min(n.start_time) FROM breakdowns n
            WHERE n.factory_id = r.factory_id AND n.line_id = r.line_id AND n.start_time > r.end_time
        ) AS failed_at,
        (SELECT max(start_time) FROM current_events) AS log_end
    FROM breakdowns r
    WHERE end_time >= start_time
),
hours AS (
    SELECT outcome,
        ceil(epoch(coalesce(failed_at, log_end) - end_time) / 3600)::BIGINT AS hour,
        count(failed_at) AS failed,
        count(*) - count(failed_at) AS censored
    FROM repairs
    WHERE end_time < log_end
    GROUP BY ALL
),
risks AS (
    SELECT *, sum(failed + censored) OVER (PARTITION BY outcome ORDER BY hour DESC)::BIGINT AS at_risk FROM hours
)
SELECT *, product(1 - failed / at_risk) OVER (PARTITION BY outcome ORDER BY hour) AS survival
FROM risks

WITH readings AS (SELECT timestamp::DATE AS date, factory_id, line_id, coalesce(oee, 0) AS oee FROM current_readings)
SELECT d.date, d.factory_id, d.line_id,
    avg(r.oee) FILTER (r.date = d.date) AS day_oee,
    avg(r.oee) FILTER (d.date - r.date BETWEEN 0 AND 6) AS week_oee,
    count(*) FILTER (d.date - r.date BETWEEN 0 AND 6) AS week_readings,
    avg(r.oee) FILTER (d.date - r.date BETWEEN 7 AND 13) AS prior_week_oee
FROM (SELECT DISTINCT date, factory_id, line_id FROM readings) d JOIN readings r USING (factory_id, line_id)
GROUP BY ALL

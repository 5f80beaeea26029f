WITH stored AS (SELECT * EXCLUDE (received_at) FROM current_readings),
incoming AS (SELECT * FROM newest_file_readings),
resent AS (SELECT * FROM incoming SEMI JOIN stored USING (timestamp, factory_id, line_id))
SELECT *, 'kept' AS action FROM stored ANTI JOIN incoming USING (timestamp, factory_id, line_id)
UNION ALL SELECT *, 'inserted' FROM incoming ANTI JOIN stored USING (timestamp, factory_id, line_id)
UNION ALL SELECT *, 'unchanged' FROM (SELECT * FROM resent INTERSECT SELECT * FROM stored)
UNION ALL SELECT *, 'updated' FROM (SELECT * FROM resent EXCEPT SELECT * FROM stored)

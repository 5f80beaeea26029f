WITH newest AS (
    SELECT * FROM current_readings QUALIFY timestamp = max(timestamp) OVER (PARTITION BY factory_id, line_id)
)
SELECT factory_id, line_id, timestamp AS last_seen, machine_state, product_id, order_id, operator_id, oee,
    coalesce(maintenance_due_date < timestamp::DATE, false) AS maintenance_overdue,
    timestamp < max(timestamp) OVER () - INTERVAL 2 HOUR AS silent
FROM newest

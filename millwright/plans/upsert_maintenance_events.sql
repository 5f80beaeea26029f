WITH first_seen AS (SELECT event_id, min(received_at) AS first_received_at FROM maintenance_events GROUP BY event_id)
SELECT * FROM current_events JOIN first_seen USING (event_id)

WITH fact_readings AS (SELECT * FROM current_readings),
fact_bookings AS (SELECT * FROM maintenance_events)
SELECT * FROM facts_of_inputs

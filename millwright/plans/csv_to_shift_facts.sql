WITH fact_readings AS (SELECT * FROM newest_file_readings),
fact_bookings AS (SELECT * FROM load_maintenance_csv)
SELECT * FROM facts_of_inputs

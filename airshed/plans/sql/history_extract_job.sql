SELECT * EXCLUDE (response_id, position) FROM fetched_readings

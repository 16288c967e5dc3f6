SELECT hour, aqi, so2, no2, co
FROM current_readings
WHERE date = DATE '2025-06-07' AND lat = 21.75 AND lon = 105.0

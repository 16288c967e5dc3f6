SELECT lat, lon, dt, day_of_week, hour, aqi
FROM current_readings
WHERE month = 4 AND aqi IS NOT NULL

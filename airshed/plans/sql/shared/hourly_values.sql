-- The hours that have a plausible PM2.5.
SELECT lat, lon, hour_start, date, year, month, day_of_week, hour, pm2_5
FROM last_of_hour
WHERE pm2_5 BETWEEN 0 AND 1000

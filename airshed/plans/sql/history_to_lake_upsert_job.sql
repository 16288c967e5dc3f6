SELECT *, 'new' AS origin FROM newest_fetched
UNION ALL
SELECT dt, lat, lon, co, nitric_oxide, no2, o3, so2, pm2_5, pm10, nh3, aqi_level, 'stored'
FROM current_readings
ANTI JOIN newest_fetched USING (dt, lat, lon)
WHERE floor(dt / 86400) IN (SELECT floor(dt / 86400) FROM newest_fetched)

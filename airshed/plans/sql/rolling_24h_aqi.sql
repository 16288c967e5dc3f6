SELECT lat, lon, dt,
    count(aqi) OVER day AS readings, avg(aqi) OVER day AS mean_aqi, max(aqi) OVER day AS max_aqi
FROM current_readings
WINDOW day AS (PARTITION BY lat, lon ORDER BY dt RANGE BETWEEN 86399 PRECEDING AND CURRENT ROW)

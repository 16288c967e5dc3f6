-- The means of each date and point.
SELECT date, date_id, year, month, lat, lon,
    count(*) AS readings,
    avg(aqi) AS daily_avg_aqi,
    avg(pm2_5) AS daily_avg_pm2_5,
    avg(pm10) AS daily_avg_pm10,
    avg(o3) AS daily_avg_o3,
    avg(so2) AS daily_avg_so2,
    avg(no2) AS daily_avg_no2,
    avg(co) AS daily_avg_co
FROM current_readings
GROUP BY ALL

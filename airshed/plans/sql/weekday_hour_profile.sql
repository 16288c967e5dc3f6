SELECT lat, lon, day_of_week, hour,
    count(*) AS hours, avg(pm2_5) AS mean_pm2_5, median(pm2_5) AS median_pm2_5
FROM hourly_values
GROUP BY ALL

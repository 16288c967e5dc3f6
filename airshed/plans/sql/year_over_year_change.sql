SELECT lat, lon, later.year, month,
    count(*) AS paired_days,
    avg(later.daily_avg_aqi) AS avg_aqi,
    avg(earlier.daily_avg_aqi) AS previous_avg_aqi,
    avg_aqi / nullif(previous_avg_aqi, 0) AS ratio
FROM daily_means AS later
JOIN daily_means AS earlier USING (lat, lon, month)
WHERE later.date_id = earlier.date_id + 10000
    AND later.daily_avg_aqi IS NOT NULL
    AND earlier.daily_avg_aqi IS NOT NULL
GROUP BY lat, lon, later.year, month

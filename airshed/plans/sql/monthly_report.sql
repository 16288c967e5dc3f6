SELECT lat, lon, date, daily_avg_aqi, daily_avg_so2, daily_avg_no2, daily_avg_co, daily_avg_o3
FROM daily_means
WHERE year = 2025 AND month = 4

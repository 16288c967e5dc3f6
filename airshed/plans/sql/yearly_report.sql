SELECT lat, lon, month,
    round(avg(daily_avg_aqi)::DECIMAL(24, 9), 2)::DOUBLE AS avg_aqi,
    round(avg(daily_avg_so2)::DECIMAL(24, 9), 2)::DOUBLE AS avg_so2,
    round(avg(daily_avg_no2)::DECIMAL(24, 9), 2)::DOUBLE AS avg_no2
FROM daily_means
WHERE year = 2025
GROUP BY ALL

SELECT lat, lon, date,
    count(aqi) AS readings,
    avg(aqi) AS mean_aqi,
    min(aqi) AS min_aqi,
    max(aqi) AS max_aqi,
    stddev_samp(aqi) AS std_aqi
FROM current_readings
GROUP BY ALL

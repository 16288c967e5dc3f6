SELECT date,
    count(*) AS row_count,
    count(*) FILTER (pm2_5 NOT BETWEEN 0 AND 1000) AS bad_pm2_5,
    count(*) FILTER (aqi_level NOT IN (1, 2, 3, 4, 5)) AS bad_aqi_level,
    count(*) - count(pm2_5) AS null_pm2_5,
    count(*) - count(aqi_level) AS null_aqi_level,
    bad_pm2_5 = 0 AND bad_aqi_level = 0 AS success
FROM dated_readings
GROUP BY date

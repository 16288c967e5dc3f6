SELECT lat, lon,
    min(hour_start) AS first_hour,
    max(hour_start) AS last_hour,
    count(*) AS hours,
    avg(pm2_5) AS mean_pm2_5,
    max(pm2_5) AS peak_pm2_5,
    first(hour_start ORDER BY pm2_5 DESC, hour_start) AS peak_hour
FROM (
    SELECT *,
        hour_start - to_hours(row_number() OVER (PARTITION BY lat, lon ORDER BY hour_start)) AS run
    FROM hourly_values
    WHERE pm2_5 >= 55.5
)
GROUP BY lat, lon, run
HAVING count(*) >= 3

SELECT year, month,
    row_number() OVER (
        PARTITION BY year, month ORDER BY unhealthy_hours DESC, peak_pm2_5 DESC, lat, lon
    )::INT AS position,
    lat, lon, valid_hours, unhealthy_hours, peak_pm2_5
FROM (
    SELECT year, month, lat, lon,
        count(*) AS valid_hours,
        count(*) FILTER (pm2_5 >= 55.5) AS unhealthy_hours,
        max(pm2_5) AS peak_pm2_5
    FROM hourly_values
    GROUP BY ALL
)
QUALIFY position <= 10

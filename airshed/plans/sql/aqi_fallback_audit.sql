SELECT year, month, reason,
    count(*) AS readings,
    count(DISTINCT (lat, lon)) AS points,
    min(pm2_5) AS min_pm2_5,
    max(pm2_5) AS max_pm2_5,
    count(*) / any_value(filled) AS share
FROM (
    SELECT *,
        count(pm2_5) OVER (PARTITION BY year, month) AS filled,
        CASE
            WHEN pm2_5 < 0 THEN 'negative'
            WHEN pm2_5 > 500.4 THEN 'above_scale'
            WHEN pm2_5 > 12 AND aqi = 8.5 THEN 'between_bands'
        END AS reason
    FROM current_readings
)
WHERE reason IS NOT NULL
GROUP BY ALL

WITH past AS (
    SELECT *, quantile_disc(pm2_5, 0.5) OVER (PARTITION BY lat, lon, hour) AS baseline
    FROM hourly_values
    WHERE date < DATE '2025-06-09'
), learned AS (
    SELECT lat, lon, hour, baseline, quantile_disc(abs(pm2_5 - baseline), 0.5) AS spread
    FROM past
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT lat, lon, hour_start, pm2_5, baseline, spread,
    (pm2_5 - baseline) / nullif(spread, 0) AS score
FROM hourly_values
JOIN learned USING (lat, lon, hour)
WHERE date >= DATE '2025-06-09'

WITH spans AS (
    SELECT *,
        date_diff('hour', hour_start, lead(hour_start) OVER point) AS span,
        lead(pm2_5) OVER point AS following
    FROM hourly_values
    WINDOW point AS (PARTITION BY lat, lon ORDER BY hour_start)
)
SELECT lat, lon, hour_start, pm2_5, false AS filled FROM spans
UNION ALL
SELECT lat, lon, hour_start + to_hours(step), pm2_5 + (following - pm2_5) * step / span, true
FROM (SELECT *, unnest(range(1, span)) AS step FROM spans WHERE span <= 7)

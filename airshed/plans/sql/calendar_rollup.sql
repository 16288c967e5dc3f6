SELECT grain, period,
    count(*) AS point_days,
    count(DISTINCT (lat, lon)) AS points,
    avg(daily_avg_aqi) AS avg_aqi,
    max(daily_avg_aqi) AS max_daily_aqi
FROM (
    SELECT *,
        unnest(['day', 'month', 'year', 'all']) AS grain,
        unnest([date::VARCHAR, strftime(date, '%Y-%m'), year::VARCHAR, 'all']) AS period
    FROM daily_means
    WHERE daily_avg_aqi IS NOT NULL
)
GROUP BY ALL

WITH valid AS (
    SELECT lat, lon, (hour_start + INTERVAL 7 HOUR)::DATE AS day,
        sum(pm2_5::DECIMAL(9, 2)) > 35.4 * count(*) AS exceeds
    FROM hourly_values
    GROUP BY lat, lon, day
    HAVING count(*) >= 18
), streaks AS (
    SELECT *, year(day)::INT AS year,
        day - row_number() OVER (PARTITION BY lat, lon, exceeds ORDER BY day)::INT AS streak
    FROM valid
)
SELECT lat, lon, year,
    count(*) AS valid_days,
    count(*) FILTER (exceeds) AS exceeding_days,
    coalesce(max(length) FILTER (exceeds), 0) AS longest_streak
FROM (SELECT *, count(*) OVER (PARTITION BY lat, lon, year, exceeds, streak) AS length FROM streaks)
GROUP BY ALL

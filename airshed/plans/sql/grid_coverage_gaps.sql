WITH steps AS (
    SELECT *, lag(hour_start) OVER (PARTITION BY lat, lon ORDER BY hour_start) AS earlier
    FROM (SELECT DISTINCT lat, lon, hour_start FROM dated_readings)
), swept AS (
    SELECT DISTINCT hour_start AS swept_hour FROM dated_readings
)
SELECT lat, lon,
    earlier + INTERVAL 1 HOUR AS gap_start,
    hour_start - INTERVAL 1 HOUR AS gap_end,
    date_diff('hour', earlier, hour_start) - 1 AS missing_hours,
    (SELECT count(*) FROM swept WHERE swept_hour > earlier AND swept_hour < hour_start)
        AS swept_hours
FROM steps
WHERE hour_start > earlier + INTERVAL 1 HOUR

SELECT storm_id,
    count(*) AS point_hours,
    count(DISTINCT (lat, lon)) AS points,
    avg(during) AS mean_during,
    avg(day_before) AS mean_day_before
FROM (
    SELECT DISTINCT storm_id, a.lat, a.lon, a.hour_start, a.pm2_5 AS during, b.pm2_5 AS day_before
    FROM storm_tracks AS fix
    JOIN hourly_values AS a
        ON a.hour_start = date_trunc('hour', make_timestamp(epoch_us(observed_at)))
    JOIN hourly_values AS b
        ON b.lat = a.lat AND b.lon = a.lon AND b.hour_start = a.hour_start - INTERVAL 24 HOUR
    WHERE storm_id IS NOT NULL AND 2 * 6371 * asin(sqrt(
        pow(sin(radians(a.lat - fix.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(fix.lat)) * pow(sin(radians(a.lon - fix.lon) / 2), 2)
    )) <= 50
)
GROUP BY storm_id

WITH RECURSIVE hot AS (
    SELECT date, lat, lon
    FROM hourly_values
    WHERE pm2_5 >= 55.5 AND lat % 0.25 = 0 AND lon % 0.25 = 0
    GROUP BY ALL
    HAVING count(*) >= 3
), reach AS (
    SELECT date, lat, lon, lat AS to_lat, lon AS to_lon FROM hot
    UNION
    SELECT reach.date, reach.lat, reach.lon, hot.lat, hot.lon
    FROM reach
    JOIN hot
        ON hot.date = reach.date AND abs(hot.lat - to_lat) <= 0.25 AND abs(hot.lon - to_lon) <= 0.25
)
SELECT date, lat, lon,
    min([to_lat, to_lon])[1] AS region_lat,
    min([to_lat, to_lon])[2] AS region_lon,
    count(*) AS region_points
FROM reach
GROUP BY date, lat, lon

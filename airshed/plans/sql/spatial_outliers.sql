WITH cells AS (
    SELECT * FROM hourly_values WHERE lat % 0.25 = 0 AND lon % 0.25 = 0
)
SELECT *, CASE WHEN pm2_5 > neighbour_median THEN 'high' ELSE 'low' END AS direction
FROM (
    SELECT a.lat, a.lon, hour_start, a.pm2_5,
        count(*)::INT AS neighbours, quantile_disc(b.pm2_5, 0.5) AS neighbour_median
    FROM cells AS a
    JOIN cells AS b USING (hour_start)
    WHERE greatest(abs(a.lat - b.lat), abs(a.lon - b.lon)) = 0.25
    GROUP BY ALL
)
WHERE neighbours >= 3 AND (pm2_5 > 4 * neighbour_median OR pm2_5 < neighbour_median / 4)

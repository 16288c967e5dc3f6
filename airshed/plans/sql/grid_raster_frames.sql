WITH cells AS (
    SELECT *, 102 + 8.75 * floor((lon - 102) / 8.75) AS tile_lon
    FROM last_of_hour
    WHERE date = DATE '2025-06-07' AND lat BETWEEN 8 AND 23.5 AND lat % 0.25 = 0 AND lon % 0.25 = 0
), places AS (
    SELECT tile_lon, (i // 2205)::INT AS hour,
        8 + (i // 35 % 63) / 4 AS lat, tile_lon + (i % 35) / 4 AS lon
    FROM (SELECT tile_lon, unnest(range(24 * 2205)) AS i FROM (SELECT DISTINCT tile_lon FROM cells))
), lines AS (
    SELECT tile_lon, hour, attribute, lat, list(value ORDER BY lon) AS line
    FROM (
        SELECT tile_lon, hour, lat, lon,
            unnest(['co', 'nitric_oxide', 'no2', 'o3', 'so2', 'pm2_5', 'pm10', 'nh3']) AS attribute,
            unnest([co, nitric_oxide, no2, o3, so2, pm2_5, pm10, nh3]) AS value
        FROM places
        LEFT JOIN cells USING (tile_lon, hour, lat, lon)
    )
    GROUP BY ALL
)
SELECT tile_lon, hour, attribute, list(line ORDER BY lat DESC) AS raster
FROM lines
GROUP BY ALL

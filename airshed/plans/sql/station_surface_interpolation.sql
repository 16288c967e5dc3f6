-- Looks 2 grid lines north and south and 6 east and west, which covers 25 km up to latitude 80.
WITH kept AS (
    SELECT *, date_trunc('hour', measured_at) AS hour_start
    FROM cell_readings
    QUALIFY row_number() OVER (
        PARTITION BY uid, hour_start ORDER BY measured_at DESC, number DESC, lat DESC, lon DESC
    ) = 1
), near AS (
    SELECT hour_start, number,
        cell_lat + (i // 13 - 2) / 4 AS grid_lat,
        cell_lon + (i % 13 - 6) / 4 AS grid_lon,
        2 * 6371 * asin(sqrt(
            pow(sin(radians(grid_lat - lat) / 2), 2)
            + cos(radians(lat)) * cos(radians(grid_lat)) * pow(sin(radians(grid_lon - lon) / 2), 2)
        )) AS km
    FROM (SELECT *, unnest(range(5 * 13)) AS i FROM kept)
)
SELECT hour_start, grid_lat AS lat, grid_lon AS lon,
    count(*) AS stations,
    sum(number / pow(greatest(km, 1), 2)) / sum(1 / pow(greatest(km, 1), 2)) AS aqi
FROM near
WHERE km <= 25
GROUP BY ALL

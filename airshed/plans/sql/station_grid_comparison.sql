WITH grid AS (
    SELECT lat, lon, make_timestamp(dt * 1000000) AS read_at, aqi
    FROM current_readings
    WHERE aqi IS NOT NULL
), matches AS (
    SELECT uid, number, CASE WHEN read_at >= measured_at - INTERVAL 3 HOUR THEN aqi END AS grid_aqi
    FROM cell_readings
    ASOF LEFT JOIN grid ON grid.lat = cell_lat AND grid.lon = cell_lon AND measured_at >= read_at
)
SELECT uid,
    count(*) AS readings,
    count(grid_aqi) AS matched,
    avg(number) FILTER (grid_aqi IS NOT NULL) AS mean_station_aqi,
    avg(grid_aqi) AS mean_grid_aqi,
    avg(abs(number - grid_aqi)) AS mean_abs_diff
FROM matches
GROUP BY uid

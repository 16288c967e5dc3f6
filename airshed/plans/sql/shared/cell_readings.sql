-- The distinct complete station readings, with their nearest grid point.
SELECT DISTINCT uid, measured_at, lat, lon, number,
    round(lat * 4) / 4 AS cell_lat, round(lon * 4) / 4 AS cell_lon
FROM logged_rows
WHERE COLUMNS(['uid', 'measured_at', 'lat', 'lon', 'number']) IS NOT NULL

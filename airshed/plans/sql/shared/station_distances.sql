-- Great-circle kilometres between the last positions of stations in nearby latitudes.
WITH positions AS (
    SELECT uid, lat, lon
    FROM logged_rows
    WHERE COLUMNS(['uid', 'measured_at', 'lat', 'lon']) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY measured_at DESC, lat DESC, lon DESC) = 1
)
SELECT a.uid, b.uid AS other_uid,
    2 * 6371 * asin(sqrt(
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
    )) AS km
FROM positions AS a
JOIN positions AS b ON b.lat BETWEEN a.lat - 0.25 AND a.lat + 0.25

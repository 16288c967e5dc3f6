WITH sightings AS (
    SELECT uid, measured_at, lat, lon, station
    FROM logged_rows
    WHERE COLUMNS(['uid', 'measured_at', 'lat', 'lon', 'station']) IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY uid, measured_at ORDER BY lat DESC, lon DESC, station DESC) = 1
), changes AS (
    SELECT *,
        (lat, lon, station) IS DISTINCT FROM
            lag((lat, lon, station)) OVER (PARTITION BY uid ORDER BY measured_at) AS changed
    FROM sightings
), numbered AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY uid ORDER BY measured_at)::INT AS version
    FROM changes
)
SELECT uid, version, lat, lon, station,
    min(measured_at) AS valid_from,
    lead(min(measured_at)) OVER (PARTITION BY uid ORDER BY version) AS valid_to,
    count(*) AS readings
FROM numbered
GROUP BY uid, version, lat, lon, station

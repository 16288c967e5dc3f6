SELECT DISTINCT
    uid AS station_id, lat AS latitude, lon AS longitude, aqi, measured_at AS ts, station
FROM logged_rows
WHERE measured_at BETWEEN TIMESTAMP '2025-06-11 06:00:00' AND TIMESTAMP '2025-06-11 12:00:00'

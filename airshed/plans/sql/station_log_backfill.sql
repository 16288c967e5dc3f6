SELECT uid, lat, lon, aqi, measured_at, station FROM decoded_messages
EXCEPT
SELECT uid, lat, lon, aqi, measured_at, station FROM logged_rows
EXCEPT
SELECT NULL, NULL, NULL, NULL, NULL, NULL

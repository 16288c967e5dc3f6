-- Each point's last row of every hour.
SELECT * FROM dated_readings
QUALIFY row_number() OVER (PARTITION BY lat, lon, hour_start ORDER BY dt DESC, load_id DESC) = 1

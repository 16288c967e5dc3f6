SELECT msg_partition, msg_offset, load_id, uid, measured_at, aqi, pm2_5
FROM decoded_messages AS message
JOIN (SELECT DISTINCT * FROM lake_readings) AS grid
    ON grid.lat = round(message.lat * 4) / 4
    AND grid.lon = round(message.lon * 4) / 4
    AND dt = epoch(date_trunc('hour', measured_at))
WHERE uid IS NOT NULL

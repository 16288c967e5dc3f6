SELECT date_trunc('minute', measured_at) AS frame_minute,
    count(*) AS stored_rows,
    count(DISTINCT (uid, lat, lon, aqi, measured_at, station)) AS points,
    max(number) AS max_weight
FROM (
    SELECT uid, lat, lon, aqi, measured_at, station, number FROM logged_rows
    UNION ALL
    SELECT uid, lat, lon, aqi, measured_at, station, number FROM decoded_messages
    QUALIFY msg_offset >= min(msg_offset) FILTER (sent_at >= TIMESTAMP '2025-06-11 13:00:00')
        OVER (PARTITION BY msg_partition)
)
WHERE measured_at IS NOT NULL
GROUP BY ALL

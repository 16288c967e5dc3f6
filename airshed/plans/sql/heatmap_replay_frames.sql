SELECT dense_rank() OVER (ORDER BY date_trunc('minute', measured_at)) AS frame_number,
    date_trunc('minute', measured_at) AS frame_minute, uid, lat, lon, number AS weight
FROM (SELECT DISTINCT * FROM logged_rows)
WHERE measured_at IS NOT NULL

SELECT date_trunc('minute', measured_at) AS frame_minute, lat, lon, number AS weight
FROM (SELECT DISTINCT * FROM logged_rows)
WHERE measured_at BETWEEN TIMESTAMP '2025-06-11 06:00:00' AND TIMESTAMP '2025-06-11 12:00:00'
QUALIFY rank() OVER (ORDER BY frame_minute) = 1

SELECT frame_minute, row_number() OVER (ORDER BY frame_minute) AS frame_number
FROM (SELECT DISTINCT date_trunc('minute', measured_at) AS frame_minute FROM logged_rows)
WHERE frame_minute IS NOT NULL

WITH pauses AS (
    SELECT *,
        measured_at >= lag(measured_at) OVER (PARTITION BY uid ORDER BY measured_at)
            + INTERVAL 2 HOUR AS paused
    FROM (SELECT DISTINCT uid, measured_at FROM decoded_messages WHERE timely AND uid IS NOT NULL)
)
SELECT uid, min(measured_at) AS first_at, max(measured_at) AS last_at, count(*) AS readings
FROM (
    SELECT *, count(*) FILTER (paused) OVER (PARTITION BY uid ORDER BY measured_at) AS session
    FROM pauses
)
GROUP BY uid, session

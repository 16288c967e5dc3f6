WITH highest AS (
    SELECT uid, measured_at, max(number) AS aqi
    FROM logged_rows
    WHERE uid IS NOT NULL AND measured_at IS NOT NULL AND number IS NOT NULL
    GROUP BY ALL
)
SELECT uid, min(measured_at) AS first_at, max(measured_at) AS last_at, count(*) AS readings, aqi
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY uid ORDER BY measured_at)
        - row_number() OVER (PARTITION BY uid, aqi ORDER BY measured_at) AS run
    FROM highest
)
GROUP BY uid, aqi, run
HAVING readings >= 6 AND last_at >= first_at + INTERVAL 6 HOUR

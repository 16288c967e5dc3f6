-- Every moderate reading ends a stretch; a stretch with an unhealthy reading holds one alert.
WITH highest AS (
    SELECT uid, measured_at, max(number) AS aqi
    FROM decoded_messages
    WHERE timely AND uid IS NOT NULL AND number IS NOT NULL
    GROUP BY ALL
)
SELECT uid, min(measured_at) AS raised_at, cleared_at, max(aqi) AS peak_aqi
FROM (
    SELECT *,
        min(measured_at) FILTER (aqi <= 100) OVER (PARTITION BY uid ORDER BY measured_at DESC)
            AS cleared_at
    FROM highest
)
WHERE aqi >= 151
GROUP BY uid, cleared_at

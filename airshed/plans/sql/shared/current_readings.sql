-- The version of the highest load per time and point, with its index.
SELECT reading.*,
    CASE WHEN pm2_5 IS NOT NULL THEN
        coalesce((index_high - index_low) / (high - low) * (pm2_5 - low) + index_low, 8.5)
    END AS aqi
FROM (
    SELECT * FROM dated_readings
    QUALIFY row_number() OVER (PARTITION BY dt, lat, lon ORDER BY load_id DESC) = 1
) AS reading
LEFT JOIN pm25_bands ON pm2_5 BETWEEN low AND high

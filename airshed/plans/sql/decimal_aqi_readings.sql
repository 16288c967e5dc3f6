-- The index is a fraction with a denominator under 15,000, so adding 1e-9 settles only true halves.
SELECT dt,
    (round(lat * 4) / 4)::DECIMAL(5, 2) AS lat,
    (round(lon * 4) / 4)::DECIMAL(5, 2) AS lon,
    try_cast(pm2_5 AS DECIMAL(5, 2)) AS pm2_5,
    try_cast(co AS DECIMAL(5, 2)) AS co,
    date,
    ((index_high - index_low) * (pm2_5 - low) / (high - low) + index_low + 1e-9)::DECIMAL(5, 2)
        AS aqi,
    hour
FROM dated_readings
LEFT JOIN pm25_bands ON pm2_5 BETWEEN low AND high

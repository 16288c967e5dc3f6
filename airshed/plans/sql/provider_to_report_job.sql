SELECT lat, lon, year(date)::INT AS year, month(date)::INT AS month,
    count(*) AS days, sum(kept)::BIGINT AS readings, avg(aqi) AS avg_aqi
FROM (
    SELECT lat, lon, make_timestamp(dt * 1000000)::DATE AS date,
        count(*) AS kept,
        avg(coalesce((index_high - index_low) / (high - low) * (pm2_5 - low) + index_low, 8.5))
            FILTER (pm2_5 IS NOT NULL) AS aqi
    FROM newest_fetched
    LEFT JOIN pm25_bands ON pm2_5 BETWEEN low AND high
    GROUP BY ALL
)
GROUP BY ALL

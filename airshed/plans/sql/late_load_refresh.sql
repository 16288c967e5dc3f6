WITH behind AS (
    SELECT *,
        coalesce(load_id > (
            SELECT max(load_id) FROM load_lineage
            WHERE executed_at < TIMESTAMPTZ '2025-06-09 12:00:00+00'
        ), true) AS late
    FROM dated_readings
    WHERE date < DATE '2025-06-09'
), earlier AS (
    SELECT date, lat, lon,
        count(*) AS known,
        avg(coalesce((index_high - index_low) / (high - low) * (pm2_5 - low) + index_low, 8.5))
            FILTER (pm2_5 IS NOT NULL) AS aqi_before
    FROM (
        SELECT * FROM behind
        WHERE NOT late
        QUALIFY row_number() OVER (PARTITION BY dt, lat, lon ORDER BY load_id DESC) = 1
    )
    LEFT JOIN pm25_bands ON pm2_5 BETWEEN low AND high
    GROUP BY ALL
)
SELECT date, lat, lon,
    coalesce(known, 0) AS readings_before, readings AS readings_after,
    aqi_before, daily_avg_aqi AS aqi_after
FROM (SELECT DISTINCT date, lat, lon FROM behind WHERE late)
JOIN daily_means USING (date, lat, lon)
LEFT JOIN earlier USING (date, lat, lon)

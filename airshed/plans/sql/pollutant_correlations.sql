WITH measured AS (
    SELECT dt, lat, lon,
        unnest(['co', 'nitric_oxide', 'no2', 'o3', 'so2', 'pm2_5', 'pm10', 'nh3']) AS pollutant,
        unnest([co, nitric_oxide, no2, o3, so2, pm2_5, pm10, nh3]) AS value
    FROM current_readings
), paired AS (
    SELECT lat, lon, a.pollutant AS pollutant_a, b.pollutant AS pollutant_b,
        CASE WHEN a.value >= 0 AND b.value >= 0 THEN a.value END AS x,
        CASE WHEN a.value >= 0 AND b.value >= 0 THEN b.value END AS y
    FROM measured AS a
    JOIN measured AS b USING (dt, lat, lon)
    WHERE a.pollutant < b.pollutant
)
SELECT lat, lon, pollutant_a, pollutant_b,
    count(x) AS readings,
    CASE WHEN count(x) >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END
        AS correlation
FROM paired
GROUP BY lat, lon, pollutant_a, pollutant_b

WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY dt, lat, lon ORDER BY load_id) AS number
    FROM (SELECT DISTINCT * FROM lake_readings)
)
SELECT dt, lat, lon, b.load_id, a.load_id AS previous_load_id,
    concat_ws(',',
        CASE WHEN a.aqi_level IS DISTINCT FROM b.aqi_level THEN 'aqi_level' END,
        CASE WHEN a.co IS DISTINCT FROM b.co THEN 'co' END,
        CASE WHEN a.nh3 IS DISTINCT FROM b.nh3 THEN 'nh3' END,
        CASE WHEN a.nitric_oxide IS DISTINCT FROM b.nitric_oxide THEN 'nitric_oxide' END,
        CASE WHEN a.no2 IS DISTINCT FROM b.no2 THEN 'no2' END,
        CASE WHEN a.o3 IS DISTINCT FROM b.o3 THEN 'o3' END,
        CASE WHEN a.pm10 IS DISTINCT FROM b.pm10 THEN 'pm10' END,
        CASE WHEN a.pm2_5 IS DISTINCT FROM b.pm2_5 THEN 'pm2_5' END,
        CASE WHEN a.so2 IS DISTINCT FROM b.so2 THEN 'so2' END
    ) AS changed_columns,
    a.pm2_5 AS old_pm2_5,
    b.pm2_5 AS new_pm2_5
FROM versions AS a
JOIN versions AS b USING (dt, lat, lon)
WHERE b.number = a.number + 1 AND changed_columns <> ''

SELECT *, bool_and(allowed) OVER (PARTITION BY column_name) AS column_success
FROM (
    SELECT 'aqi_level' AS column_name, aqi_level::DOUBLE AS observed_value, count(*) AS row_count,
        aqi_level BETWEEN 1 AND 5 AS allowed
    FROM lake_readings
    WHERE aqi_level IS NOT NULL
    GROUP BY aqi_level
    UNION ALL
    SELECT 'lat', lat, count(*), lat BETWEEN 8 AND 23.5 AND lat % 0.25 = 0
    FROM lake_readings
    GROUP BY lat
)

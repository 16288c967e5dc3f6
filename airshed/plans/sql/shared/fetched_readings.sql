-- The entries as readings. JSON text keeps its quotes here, so only numbers survive the cast.
SELECT
    CASE WHEN try_cast((entry -> '$.dt')::VARCHAR AS DOUBLE) % 1 = 0
        THEN try_cast(entry -> '$.dt' AS BIGINT)
    END AS dt,
    lat,
    lon,
    try_cast((entry -> '$.components.co')::VARCHAR AS DOUBLE) AS co,
    try_cast((entry -> '$.components.no')::VARCHAR AS DOUBLE) AS nitric_oxide,
    try_cast((entry -> '$.components.no2')::VARCHAR AS DOUBLE) AS no2,
    try_cast((entry -> '$.components.o3')::VARCHAR AS DOUBLE) AS o3,
    try_cast((entry -> '$.components.so2')::VARCHAR AS DOUBLE) AS so2,
    try_cast((entry -> '$.components.pm2_5')::VARCHAR AS DOUBLE) AS pm2_5,
    try_cast((entry -> '$.components.pm10')::VARCHAR AS DOUBLE) AS pm10,
    try_cast((entry -> '$.components.nh3')::VARCHAR AS DOUBLE) AS nh3,
    CASE WHEN try_cast((entry -> '$.main.aqi')::VARCHAR AS DOUBLE) % 1 = 0
        THEN try_cast(entry -> '$.main.aqi' AS BIGINT)
    END AS aqi_level,
    response_id,
    position
FROM response_entries

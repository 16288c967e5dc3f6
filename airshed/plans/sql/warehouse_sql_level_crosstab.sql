SELECT year, aqi_level,
    CASE
        WHEN aqi IS NULL THEN 'unknown'
        WHEN round(aqi) <= 50 THEN 'good'
        WHEN round(aqi) <= 100 THEN 'moderate'
        WHEN round(aqi) <= 150 THEN 'sensitive'
        WHEN round(aqi) <= 200 THEN 'unhealthy'
        WHEN round(aqi) <= 300 THEN 'very_unhealthy'
        ELSE 'hazardous'
    END AS category,
    count(*) AS readings,
    count(*) / sum(count(*)) OVER (PARTITION BY year, aqi_level) AS share
FROM current_readings
WHERE aqi_level IS NOT NULL
GROUP BY year, aqi_level, category

-- Concentrations at both ends of the seven bands, and the micrograms per cubic metre of one unit.
WITH scales(scale, priority, unit, lows, highs) AS (VALUES
    ('pm2_5', 1, 1::DOUBLE,
        [0, 12.1, 35.5, 55.5, 150.5, 250.5, 350.5], [12, 35.4, 55.4, 150.4, 250.4, 350.4, 500.4]),
    ('pm10', 2, 1,
        [0, 55, 155, 255, 355, 425, 505], [54, 154, 254, 354, 424, 504, 604]),
    ('o3', 3, 48 / 24.45,
        [NULL, NULL, 125, 165, 205, 405, 505], [NULL, NULL, 164, 204, 404, 504, 604]),
    ('o3 over 8 hours', 3, 48 / 24.45,
        [0, 55, 71, 86, 106, NULL, NULL], [54, 70, 85, 105, 200, NULL, NULL]),
    ('so2', 4, 64.07 / 24.45,
        [0, 36, 76, 186, 305, 605, 805], [35, 75, 185, 304, 604, 804, 1004]),
    ('no2', 5, 46.01 / 24.45,
        [0, 54, 101, 361, 650, 1250, 1650], [53, 100, 360, 649, 1249, 1649, 2049]),
    ('co', 6, 28010 / 24.45,
        [0, 4.5, 9.5, 12.5, 15.5, 30.5, 40.5], [4.4, 9.4, 12.4, 15.4, 30.4, 40.4, 50.4])
), bands AS (
    SELECT scale, priority, unnest(lows) * unit AS low, unnest(highs) * unit AS high,
        unnest([0, 51, 101, 151, 201, 301, 401]) AS base,
        unnest([50, 100, 150, 200, 300, 400, 500]) AS top
    FROM scales
), parts AS (
    SELECT lat, lon, hour_start, split_part(measured.scale, ' ', 1) AS pollutant,
        max(priority) AS priority,
        max(least((top - base) / (high - low) * (value - low) + base, top)) AS part
    FROM (
        SELECT *,
            unnest(['pm2_5', 'pm10', 'o3', 'so2', 'no2', 'co', 'o3 over 8 hours']) AS scale,
            unnest([if(pm2_5 <= 1000, pm2_5, NULL), pm10, o3, so2, no2, co, o3_mean]) AS value
        FROM (
            SELECT *, CASE WHEN o3 >= 0 THEN avg(o3) FILTER (o3 >= 0) OVER (
                PARTITION BY lat, lon ORDER BY hour_start RANGE INTERVAL 7 HOUR PRECEDING
            ) END AS o3_mean
            FROM last_of_hour
        )
    ) AS measured
    LEFT JOIN bands ON bands.scale = measured.scale AND value >= low
    GROUP BY ALL
)
SELECT lat, lon, hour_start,
    max(part) FILTER (pollutant = 'pm2_5') AS aqi_pm2_5,
    max(part) FILTER (pollutant = 'pm10') AS aqi_pm10,
    max(part) FILTER (pollutant = 'o3') AS aqi_o3,
    max(part) FILTER (pollutant = 'so2') AS aqi_so2,
    max(part) FILTER (pollutant = 'no2') AS aqi_no2,
    max(part) FILTER (pollutant = 'co') AS aqi_co,
    count(part)::INT AS pollutants,
    max(part) AS aqi,
    first(pollutant ORDER BY part DESC, priority) FILTER (part IS NOT NULL) AS dominant_pollutant
FROM parts
GROUP BY ALL

SELECT load_id, dt, lat, lon, pm2_5, aqi_level,
    concat_ws(',',
        CASE WHEN aqi_level NOT IN (1, 2, 3, 4, 5) THEN 'aqi_level_set' END,
        CASE WHEN lat NOT BETWEEN 8 AND 23.5 OR lat % 0.25 <> 0 THEN 'lat_on_grid' END,
        CASE WHEN pm2_5 NOT BETWEEN 0 AND 1000 THEN 'pm2_5_range' END
    ) AS failed_rules
FROM lake_readings
WHERE failed_rules <> ''

WITH counts AS (
    SELECT 'extract' AS suite,
        unnest(['dt_not_null', 'aqi_level_range', 'lat_on_grid']) AS rule,
        count(*) AS row_count,
        count(*) - unnest([count(dt), count(aqi_level), count(lat)]) AS null_count,
        unnest([
            count(*) FILTER (dt IS NULL),
            count(*) FILTER (aqi_level NOT BETWEEN 1 AND 5),
            count(*) FILTER (lat NOT BETWEEN 8 AND 23.5 OR lat % 0.25 <> 0)
        ]) AS unexpected_count
    FROM staged_records
    UNION ALL
    SELECT 'load',
        unnest(['dt_not_null', 'pm2_5_range', 'aqi_level_set']),
        count(*),
        count(*) - unnest([count(dt), count(pm2_5), count(aqi_level)]),
        unnest([
            count(*) FILTER (dt IS NULL),
            count(*) FILTER (pm2_5 NOT BETWEEN 0 AND 1000),
            count(*) FILTER (aqi_level NOT IN (1, 2, 3, 4, 5))
        ])
    FROM lake_readings
)
SELECT *,
    unexpected_count = 0 AS success,
    max(unexpected_count) OVER (PARTITION BY suite) = 0 AS suite_success
FROM counts

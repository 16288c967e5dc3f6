WITH rows_of_tables(table_name, date, aqi) AS (
    SELECT 'dim_location', min(date), NULL::DOUBLE FROM current_readings GROUP BY lat, lon
    UNION ALL SELECT DISTINCT 'dim_date', date, NULL FROM current_readings
    UNION ALL SELECT 'fact_air_quality', date, aqi FROM current_readings
    UNION ALL SELECT 'daily_avg', date, daily_avg_aqi FROM daily_means
), sent AS (
    SELECT *, if(date < DATE '2025-06-09', 1, 2) AS sent_by FROM rows_of_tables
)
SELECT run_number, names.table_name,
    count(*) FILTER (sent_by = run_number) AS rows_sent,
    count(sent_by) AS rows_after,
    avg(aqi) AS mean_aqi
FROM (SELECT unnest([1, 2, 3]) AS run_number)
CROSS JOIN (
    SELECT unnest(['dim_location', 'dim_date', 'fact_air_quality', 'daily_avg']) AS table_name
) AS names
LEFT JOIN sent ON sent.table_name = names.table_name AND sent_by <= run_number
GROUP BY ALL

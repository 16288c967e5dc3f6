SELECT uid,
    date_trunc('hour', measured_at) - to_hours(back) AS window_start,
    date_trunc('hour', measured_at) + to_hours(6 - back) AS window_end,
    count(*) AS readings,
    avg(number) AS mean_aqi,
    min(number) AS min_aqi,
    max(number) AS max_aqi
FROM (
    SELECT DISTINCT uid, measured_at, number, unnest(range(6)) AS back
    FROM decoded_messages
    WHERE timely AND uid IS NOT NULL AND number IS NOT NULL
)
GROUP BY ALL

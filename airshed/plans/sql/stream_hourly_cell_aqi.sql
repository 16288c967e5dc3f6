SELECT date_trunc('hour', measured_at) AS hour_start,
    round(lat * 4) / 4 AS cell_lat,
    round(lon * 4) / 4 AS cell_lon,
    count(*) AS readings,
    count(DISTINCT uid) AS stations,
    avg(number) AS mean_aqi,
    max(number) AS max_aqi
FROM (SELECT DISTINCT uid, measured_at, lat, lon, number FROM decoded_messages)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL

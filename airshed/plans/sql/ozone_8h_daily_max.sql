SELECT lat, lon, last_hour::DATE AS date, count(*) AS valid_windows, max(mean) AS max_o3_8h
FROM (
    SELECT lat, lon, hour_start + to_hours(later) AS last_hour, avg(o3) AS mean
    FROM (SELECT *, unnest(range(8)) AS later FROM last_of_hour WHERE o3 >= 0)
    GROUP BY ALL
    HAVING count(*) >= 6
)
GROUP BY ALL

SELECT date,
    strftime(date, 'year=%Y/month=%-m/day=%-d') AS folder,
    row_number() OVER (ORDER BY date DESC)::INT AS position,
    count(*) AS row_count,
    count(DISTINCT (lat, lon)) AS points,
    max(date) OVER () + 1 AS next_cursor
FROM dated_readings
WHERE date >= DATE '2025-06-09'
GROUP BY date

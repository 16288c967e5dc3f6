SELECT uid, lat, lon, aqi, time_text, station,
    count(*) AS deliveries,
    string_agg(DISTINCT feed, ',' ORDER BY feed) AS feeds
FROM poll_items
WHERE lat BETWEEN lat1 AND lat2 AND lon BETWEEN lon1 AND lon2
GROUP BY ALL

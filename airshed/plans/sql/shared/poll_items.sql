-- The reporting stations of the successful polls.
SELECT feed, lat1, lon1, lat2, lon2,
    try_cast(item ->> 'uid' AS BIGINT) AS uid,
    try_cast((item -> 'lat')::VARCHAR AS DOUBLE) AS lat,
    try_cast((item -> 'lon')::VARCHAR AS DOUBLE) AS lon,
    item ->> 'aqi' AS aqi,
    item ->> '$.station.time' AS time_text,
    item ->> '$.station.name' AS station
FROM (
    SELECT *, unnest(json_extract(payload, '$.data[*]')) AS item
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS payload FROM station_polls)
    WHERE status_code = 200 AND (payload ->> 'status') = 'ok'
)
WHERE (item ->> 'aqi') <> '-'

-- Every poll with its number of messages and, without any, the kind of its failure.
SELECT * REPLACE (make_timestamp(epoch_us(polled_at)) AS polled_at),
    CASE WHEN status_code = 200 AND (payload ->> 'status') = 'ok'
        THEN len([aqi FOR aqi IN (payload ->> '$.data[*].aqi') IF aqi <> '-']) ELSE 0
    END AS messages,
    CASE
        WHEN status_code IS NULL THEN 'timeout'
        WHEN status_code <> 200 THEN 'http_error'
        WHEN (payload ->> 'status') <> 'ok' THEN 'provider_error'
        WHEN (payload ->> 'status') IS NULL OR json_type(payload, '$.data') NOT IN ('ARRAY', 'NULL')
            THEN 'unreadable_body'
        WHEN coalesce(json_array_length(payload, '$.data'), 0) = 0 THEN 'empty'
        WHEN messages = 0 THEN 'all_silent'
    END AS failure
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS payload FROM station_polls)

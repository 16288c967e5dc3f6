-- Every message with its six station columns, its numeric index and whether it is timely.
SELECT *,
    payload ->> 'uid' AS uid,
    try_cast((payload -> 'lat')::VARCHAR AS DOUBLE) AS lat,
    try_cast((payload -> 'lon')::VARCHAR AS DOUBLE) AS lon,
    payload ->> 'aqi' AS aqi,
    payload ->> 'time' AS time_text,
    CASE
        WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ][\d:.]+')
            THEN try_cast(time_text AS TIMESTAMP)
        WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
            THEN make_timestamp(epoch_us(try_cast(time_text AS TIMESTAMPTZ)))
    END AS measured_at,
    payload ->> 'station' AS station,
    try_cast(regexp_extract(aqi, '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1) AS DOUBLE) AS number,
    measured_at BETWEEN sent_at - INTERVAL 6 HOUR AND sent_at AS timely
FROM (
    SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at),
        try(decode(msg_value)) AS value_text,
        CASE WHEN json_valid(value_text) AND regexp_matches(value_text, '^\s*\{')
            THEN value_text
        END AS payload
    FROM station_messages
)

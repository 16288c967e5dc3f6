SELECT DISTINCT uid::VARCHAR AS station_id, lat AS latitude, lon AS longitude, aqi,
    CASE
        WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ][\d:.]+')
            THEN try_cast(time_text AS TIMESTAMP)
        WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
            THEN make_timestamp(epoch_us(try_cast(time_text AS TIMESTAMPTZ)))
    END AS ts,
    station
FROM poll_items
WHERE ts BETWEEN TIMESTAMP '2025-06-14 06:00:00' AND TIMESTAMP '2025-06-14 12:00:00'

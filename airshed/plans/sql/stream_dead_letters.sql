SELECT msg_partition, msg_offset, sent_at,
    CASE
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
        WHEN payload IS NULL THEN 'malformed'
        WHEN uid IS NULL THEN 'no_uid'
        WHEN measured_at IS NULL THEN 'bad_time'
        WHEN measured_at > sent_at THEN 'future_time'
        WHEN lat IS NULL OR lon IS NULL THEN 'no_position'
        WHEN number IS NULL THEN 'bad_aqi'
    END AS reason
FROM decoded_messages
WHERE reason IS NOT NULL

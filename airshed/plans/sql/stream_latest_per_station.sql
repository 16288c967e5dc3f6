SELECT uid, measured_at, number AS aqi, lat, lon, station
FROM decoded_messages
WHERE uid IS NOT NULL AND number IS NOT NULL AND measured_at <= sent_at
QUALIFY row_number() OVER (
    PARTITION BY uid ORDER BY measured_at DESC, sent_at DESC, msg_partition DESC, msg_offset DESC
) = 1

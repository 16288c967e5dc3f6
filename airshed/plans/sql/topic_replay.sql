SELECT msg_partition, msg_offset,
    nullif(decode(msg_key), '') AS key_text,
    value_text,
    payload IS NOT NULL AS is_json
FROM decoded_messages

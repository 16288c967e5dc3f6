SELECT response_id, lat, lon,
    CASE
        WHEN status_code = 429 THEN 'retry'
        WHEN size > 0 THEN 'ok'
        WHEN json_type(payload) = 'OBJECT'
            AND coalesce(json_type(payload, '$.list'), 'NULL') IN ('NULL', 'ARRAY') THEN 'empty'
        ELSE 'failed'
    END AS outcome,
    CASE WHEN status_code = 429 THEN coalesce(retry_after, 60) END AS wait_seconds,
    coalesce(size, 0)::INT AS entries
FROM (
    SELECT *,
        CASE WHEN status_code = 200 AND json_valid(body) THEN body END AS payload,
        json_array_length(payload, '$.list') AS size
    FROM history_responses
)

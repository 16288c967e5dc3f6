-- The list entries of the successful responses, numbered within their list.
SELECT response_id, lat, lon, unnest(entries) AS entry, unnest(range(len(entries))) AS position
FROM (
    SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.list[*]') AS entries
    FROM history_responses
    WHERE status_code = 200
)

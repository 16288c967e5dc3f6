WITH missing AS (
    SELECT lat, lon,
        unnest(range(ceil(window_start / 3600)::BIGINT * 3600, window_end + 1, 3600)) AS dt
    FROM history_responses
    EXCEPT
    SELECT lat, lon, dt FROM fetched_readings
)
SELECT lat, lon, min(dt) AS refetch_start, max(dt) AS refetch_end, count(*) AS hours
FROM (
    SELECT *, dt - 3600 * row_number() OVER (PARTITION BY lat, lon ORDER BY dt) AS run FROM missing
)
GROUP BY lat, lon, run

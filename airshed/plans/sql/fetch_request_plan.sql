WITH home AS (
    SELECT (8 + (i // 35) / 4)::DOUBLE AS lat, (102 + (i % 35) / 4)::DOUBLE AS lon, true AS listed
    FROM range(2205) AS numbers(i)
), asked AS (
    SELECT lat, lon, max(window_end) FILTER (status_code = 200) AS answered_until
    FROM history_responses
    GROUP BY ALL
)
SELECT lat, lon,
    listed IS NOT NULL AS in_home_grid,
    (SELECT coalesce(max(window_end), 1672531200) FROM history_responses) AS window_start,
    epoch(TIMESTAMP '2025-07-31 23:00:00')::BIGINT AS window_end,
    answered_until
FROM home
FULL JOIN asked USING (lat, lon)

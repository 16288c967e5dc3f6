SELECT *,
    CASE
        WHEN polls = 0 THEN 'dead'
        WHEN failed_polls = polls THEN 'failing'
        WHEN messages = 0 THEN 'silent'
        ELSE 'delivering'
    END AS status
FROM (
    SELECT feed, lat1, lon1, lat2, lon2, hour_start,
        count(poll_id) AS polls,
        count(*) FILTER (failure NOT IN ('empty', 'all_silent')) AS failed_polls,
        count(*) FILTER (failure IN ('empty', 'all_silent')) AS quiet_polls,
        coalesce(sum(messages), 0)::BIGINT AS messages
    FROM (SELECT DISTINCT feed, lat1, lon1, lat2, lon2 FROM poll_outcomes)
    CROSS JOIN (SELECT DISTINCT date_trunc('hour', polled_at) AS hour_start FROM poll_outcomes)
    LEFT JOIN (SELECT *, date_trunc('hour', polled_at) AS hour_start FROM poll_outcomes)
        USING (feed, lat1, lon1, lat2, lon2, hour_start)
    GROUP BY ALL
)

SELECT date_id, lat, lon, COLUMNS('^daily_avg_'),
    CASE WHEN date < DATE '2025-06-09' THEN 1 ELSE 2 END AS run_number,
    max(date) OVER () + 1 AS next_cursor
FROM daily_means

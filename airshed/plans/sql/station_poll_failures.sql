SELECT poll_id, feed, polled_at, status_code, failure FROM poll_outcomes WHERE failure IS NOT NULL

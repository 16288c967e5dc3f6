SELECT observed_at::DATE AS date,
    dense_rank() OVER (PARTITION BY observed_at::DATE ORDER BY observed_at)::INT AS time_step,
    *
FROM (SELECT * REPLACE (make_timestamp(epoch_us(observed_at)) AS observed_at) FROM storm_tracks)
WHERE observed_at::TIME <= TIME '23:00:00'

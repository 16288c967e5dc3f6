-- Every stored row with its UTC calendar fields.
SELECT *,
    make_timestamp(dt * 1000000)::DATE AS date,
    year(date)::INT AS year,
    month(date)::INT AS month,
    strftime(date, '%Y%m%d')::BIGINT AS date_id,
    (dayofweek(date) + 1)::INT AS day_of_week,
    date_trunc('hour', make_timestamp(dt * 1000000)) AS hour_start,
    hour(hour_start)::INT AS hour
FROM lake_readings

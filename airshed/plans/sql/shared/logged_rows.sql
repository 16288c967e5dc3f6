-- The station log with UTC times and the numeric index.
SELECT * REPLACE (make_timestamp(epoch_us(measured_at)) AS measured_at),
    try_cast(regexp_extract(aqi, '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1) AS DOUBLE) AS number
FROM station_log

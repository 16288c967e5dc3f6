SELECT *,
    year(make_timestamp(dt * 1000000))::INT AS year,
    month(make_timestamp(dt * 1000000))::INT AS month,
    day(make_timestamp(dt * 1000000))::INT AS day
FROM (
    SELECT
        CASE WHEN json_type(record, '$.dt') LIKE '%BIGINT' THEN dt::BIGINT END AS dt,
        round_even(COLUMNS(* EXCLUDE (record, dt, aqi_level)) * 100, 0) / 100 AS '\0',
        CASE WHEN json_type(record, '$.aqi_level') LIKE '%BIGINT' THEN aqi_level::BIGINT END
            AS aqi_level
    FROM staged_records
)
WHERE dt IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL

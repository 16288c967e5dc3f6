-- The records of the valid staged files; numbers and decimal text as doubles.
SELECT record,
    try_cast(regexp_extract(
        COLUMNS(* EXCLUDE (record)), '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1
    ) AS DOUBLE) AS '\0'
FROM (
    SELECT record,
        record ->> 'dt' AS dt, record ->> 'lat' AS lat, record ->> 'lon' AS lon,
        record ->> 'co' AS co, record ->> 'no' AS nitric_oxide, record ->> 'no2' AS no2,
        record ->> 'o3' AS o3, record ->> 'so2' AS so2, record ->> 'pm2_5' AS pm2_5,
        record ->> 'pm10' AS pm10, record ->> 'nh3' AS nh3, record ->> 'aqi_level' AS aqi_level
    FROM (
        SELECT unnest(json_extract(CASE WHEN json_valid(json_text) THEN json_text END, '$[*]'))
            AS record
        FROM staged_files
    )
)

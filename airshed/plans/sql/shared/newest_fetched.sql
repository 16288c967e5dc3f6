-- The rounded reading of the latest response and list position per time and point.
SELECT * EXCLUDE (response_id, position)
FROM (
    SELECT dt,
        round_even(COLUMNS(* EXCLUDE (dt, aqi_level, response_id, position)) * 100, 0) / 100
            AS '\0',
        aqi_level, response_id, position
    FROM fetched_readings
    WHERE dt IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY dt, lat, lon ORDER BY response_id DESC, position DESC) = 1

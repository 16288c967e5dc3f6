SELECT date, rows_before,
    rows_before - versions AS exact_copies,
    versions - rows_after AS superseded,
    rows_after, load_count
FROM (SELECT date, count(*) AS rows_before FROM dated_readings GROUP BY date)
JOIN (
    SELECT date, count(*) AS versions FROM (SELECT DISTINCT * FROM dated_readings) GROUP BY date
) USING (date)
JOIN (
    SELECT date, count(*) AS rows_after, count(DISTINCT load_id) AS load_count
    FROM current_readings
    GROUP BY date
) USING (date)

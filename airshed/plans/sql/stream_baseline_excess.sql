WITH baselines AS (
    SELECT uid, list(number ORDER BY number)[(95 * count(*) + 99) // 100] AS baseline_aqi
    FROM (SELECT DISTINCT uid, measured_at, number FROM logged_rows)
    WHERE measured_at IS NOT NULL AND number IS NOT NULL
    GROUP BY uid
    HAVING count(*) >= 24
)
SELECT msg_partition, msg_offset, uid, measured_at, number AS aqi, baseline_aqi
FROM decoded_messages
JOIN baselines USING (uid)
WHERE number > baseline_aqi

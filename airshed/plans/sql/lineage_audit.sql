SELECT load_id,
    coalesce(audited, 0) AS lineage_rows,
    coalesce(kept, 0) AS lake_rows,
    last_executed_at, first_date, last_date,
    CASE
        WHEN audited IS NULL THEN 'no_lineage'
        WHEN kept IS NULL THEN 'no_data'
        WHEN audited > 1 THEN 'repeated'
        ELSE 'ok'
    END AS status
FROM (
    SELECT load_id, count(*) AS audited,
        make_timestamp(epoch_us(max(executed_at))) AS last_executed_at
    FROM load_lineage
    GROUP BY load_id
)
FULL JOIN (
    SELECT load_id, count(*) AS kept, min(date) AS first_date, max(date) AS last_date
    FROM dated_readings
    GROUP BY load_id
) USING (load_id)

WITH RECURSIVE links AS (
    SELECT uid, other_uid FROM station_distances WHERE km <= 1
), reach AS (
    SELECT uid, other_uid FROM links
    UNION
    SELECT reach.uid, links.other_uid FROM reach JOIN links ON links.uid = reach.other_uid
)
SELECT uid, min(other_uid) AS site_uid, count(*) AS site_size
FROM reach
GROUP BY uid

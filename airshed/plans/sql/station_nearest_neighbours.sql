SELECT uid,
    row_number() OVER (PARTITION BY uid ORDER BY round(km * 1000), other_uid)::INT AS position,
    other_uid AS neighbour_uid,
    round(km * 1000)::BIGINT AS distance_m
FROM station_distances
WHERE uid <> other_uid AND round(km * 1000) <= 25000
QUALIFY position <= 3

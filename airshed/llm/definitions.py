"""Reference DuckDB SQL for some of the corpus queries, run against the ``documents`` table."""

EXACT_DUPLICATES_SQL = r"""
SELECT
    doc_id,
    first_value(doc_id) OVER (PARTITION BY content ORDER BY length(text) DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    doc_id = keep_id AS kept,
    sha256(content) AS text_sha256
FROM (
    SELECT *, regexp_replace(text, '[\x20\x09-\x0D]', '', 'g') AS content
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
)
"""

BALANCED_SHARDS_SQL = """
SELECT doc_id, size, shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot
FROM (
    SELECT *,
        2 * sum(size) OVER (ORDER BY doc_id) - size AS twice_middle,
        (twice_middle * 40 // (2 * sum(size) OVER ()))::INT AS shard
    FROM (SELECT doc_id, strlen(coalesce(text, '')) + 16 AS size FROM documents)
)
"""

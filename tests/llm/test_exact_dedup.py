"""Tests for streaming exact deduplication against a pure Python reference."""

import re
from collections import defaultdict

import duckdb
from pyspark.sql.functions import length

from airshed.llm import definitions, queries
from airshed.llm.exact_dedup import ExactDedup, deduplicate
from airshed.streaming.runner import TRIGGER_ONCE
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import assert_same_rows, delete_last_commit, values


def group_exact_duplicates(rows):
    """Group rows by text, ignoring ASCII whitespace, with the retained row first in each group."""
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
    ):
        groups[re.sub("[ \t-\r]", "", row[1] or "")].append(row)
    return groups.values()


def assert_dedup_decisions(dedup, rows):
    expected = [
        (doc_id, group[0][0], len(group), rank == 0)
        for group in group_exact_duplicates(rows)
        for rank, (doc_id, _) in enumerate(group)
    ]
    actual = values(dedup.decisions(), "doc_id", "keep_id", "group_size", "kept")
    assert_same_rows(actual, expected)


def test_deduplicates_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (60, "o n e"),
        (61, "on\te\n"),
        (62, "One"),
        (63, "o ne"),
    ]
    docs_df = documents(spark, [*rows, *[(70, "a third of all rows")] * 200])
    dedup = deduplicate(docs_df)
    assert_dedup_decisions(dedup, [*rows, *[(70, "a third of all rows")] * 200])
    deduped_df = dedup.kept()
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [
        *(group[0] for group in group_exact_duplicates(rows)),
        (70, "a third of all rows"),
    ]
    assert_same_rows(values(deduped_df, "doc_id", "text"), expected)


def test_empty_input(spark):
    docs_df = documents(spark, [])
    dedup = deduplicate(docs_df)
    assert values(dedup.decisions()) == values(dedup.kept()) == []
    assert dedup.kept().dtypes == docs_df.dtypes


def test_state_survives_restarts_and_hash_collisions_do_not_merge_groups(spark, home):
    dedup = ExactDedup(
        home, digest=lambda text: length(text).cast("string").cast("binary")
    )
    batches = [
        [(5, "ab"), (6, "cd"), (7, "xyz")],
        [(1, "a b"), (2, "cd"), (3, "ef"), (4, "q")],
    ]
    for batch in batches:
        dedup.add(documents(spark, batch))
        dedup.start(TRIGGER_ONCE).awaitTermination()
    delete_last_commit(home / "checkpoint")
    (query := dedup.start(TRIGGER_ONCE)).awaitTermination()

    assert_dedup_decisions(dedup, [*batches[0], *batches[1]])
    assert values(dedup.decisions().filter("doc_id = 1"), "keep_id", "first_id") == [
        (1, 5)
    ]
    (state_operator,) = query.lastProgress.stateOperators
    assert any(name.startswith("rocksdb") for name in state_operator.customMetrics)


def test_result_is_independent_of_micro_batch_size(spark, home):
    rows = [(doc_id, " ".join("abc"[: doc_id % 3])) for doc_id in range(9)]
    dedup = ExactDedup(home)
    dedup.add(documents(spark, rows, partitions=2))
    (query := dedup.start(TRIGGER_ONCE, batch_bytes=1)).awaitTermination()
    assert len(query.recentProgress) == 2
    assert_dedup_decisions(dedup, rows)


def test_sample_corpus_matches_reference(spark, sample_dir):
    sample = duckdb.read_parquet(f"{sample_dir}/documents.parquet")
    expected = sample.query("documents", definitions.EXACT_DUPLICATES_SQL).fetchall()
    assert_same_rows(values(queries.exact_duplicates(spark, sample_dir)), expected)

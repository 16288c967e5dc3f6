"""Tests for sharding by distributed prefix sums, using a sequential sum as the reference."""

import zlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import lit

from airshed.llm import definitions, queries
from airshed.llm.sharding import assign_shards, write_shards
from airshed.session import configured
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    load_sample_rows,
)
from tests.support import assert_same_rows, values


@pytest.fixture(autouse=True)
def many_ranges(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_edge_case_rows_get_contiguous_slots_in_id_order(spark):
    sharded_df = assign_shards(documents(spark, make_edge_case_rows()), 5)
    actual = values(
        sharded_df.selectExpr(
            "shard", "slot", "size", "row.doc_id", "row.text", "row.part"
        )
    )
    assert_same_rows(
        [row[3:] for row in actual], [(*row, "part") for row in make_edge_case_rows()]
    )
    doc_ids = [row[3] for row in actual]
    assert doc_ids == [*sorted(doc_ids[:-2]), None, None]

    prefix_sum = 0
    total_size = sum(row[2] for row in actual)
    next_slot = Counter()
    for shard, slot, size, _, text, _ in actual:
        assert size == len((text or "").encode()) + 16
        assert (shard, slot) == (
            int((prefix_sum + size / 2) * 5 / total_size),
            next_slot[shard],
        )
        prefix_sum, next_slot[shard] = prefix_sum + size, slot + 1


def test_identical_rows_are_distributed_evenly_at_petabyte_scale(spark):
    sharded_df = assign_shards(
        documents(spark, [(1, "same")] * 40), 10, size=lit(10**17)
    )
    assert values(sharded_df.groupBy("shard").count()) == [
        (shard, 4) for shard in range(10)
    ]


def test_empty_input(spark):
    assert assign_shards(documents(spark, []), 3).isEmpty()


def test_written_shards_contain_all_documents(spark, home):
    rows = [(doc_id, generate_prose(20, doc_id)) for doc_id in range(30)]
    write_shards(documents(spark, rows), home / "shards", 4)
    written = values(
        spark.read.parquet((home / "shards").path), "shard", "slot", "doc_id", "text"
    )
    assert ({row[0] for row in written}, [row[2:] for row in written]) == (
        {0, 1, 2, 3},
        rows,
    )


def test_sample_corpus_matches_reference(spark, sample_dir):
    sharded_df = queries.balanced_shards(spark, sample_dir)
    sample = duckdb.read_parquet(f"{sample_dir}/documents.parquet")
    expected = sample.query("documents", definitions.BALANCED_SHARDS_SQL).fetchall()
    assert_same_rows(values(sharded_df, "doc_id", "size", "shard", "slot"), expected)
    rows = load_sample_rows(sample_dir)
    expected_metadata = [
        (doc_id, zlib.crc32(text.encode()), "bytes", None) for doc_id, text in rows
    ]
    assert_same_rows(
        values(sharded_df, "doc_id", "text_crc32", "law", "grown_shard"),
        expected_metadata,
    )

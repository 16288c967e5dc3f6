"""Data skew tests on a DataFrame of identical rows. All text is synthetic."""

import pytest
from pyspark.sql.functions import spark_partition_id

from airshed.llm.chat_template import format_turns
from airshed.llm.frames import range_partition
from airshed.llm.sharding import assign_shards
from airshed.llm.token_store import TokenStore
from airshed.session import configured
from tests.support import values

NUM_DUPLICATES = 800


@pytest.fixture
def copies(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield spark.range(NUM_DUPLICATES, numPartitions=8).selectExpr(
            "7L AS doc_id", "'same' AS text"
        )


def test_duplicate_keys_are_spread_across_range_partitions(copies):
    partition_ids_df = range_partition(copies, "doc_id").select(
        spark_partition_id().alias("range")
    )
    assert (
        max(values(partition_ids_df.groupBy("range").count(), "count"))
        <= NUM_DUPLICATES / 4
    )


def test_slots_are_contiguous_when_duplicates_span_partitions(copies):
    expected = [divmod(i, NUM_DUPLICATES // 5) for i in range(NUM_DUPLICATES)]
    assert values(assign_shards(copies, 5), "shard", "slot") == expected


def test_duplicates_are_written_by_multiple_tasks(copies, home, word_vocabulary):
    store = TokenStore(home / "tokens").write(copies, word_vocabulary.file, end_id=1)
    assert len(set(values(store.documents(), "shard"))) >= 4
    assert values(store.with_start(store.documents()), "start") == list(
        range(0, 2 * NUM_DUPLICATES, 2)
    )


def test_duplicate_turns_are_formatted_by_multiple_tasks(copies):
    key_exprs = "doc_id AS conv_id", "0 AS position", "0 AS step"
    parts = values(
        format_turns(copies.selectExpr(*key_exprs, "'user' AS role", "text")), "text"
    )
    assert len(parts) >= 4
    assert "".join(parts) == "<turn>user<says>same</turn>\n" * NUM_DUPLICATES

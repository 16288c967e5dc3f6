"""Split a corpus into contiguous shards of roughly equal size."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    octet_length,
    row_number,
    spark_partition_id,
)

from airshed.functions.columns import ColumnOrName
from airshed.llm.batches import sizes_to_offsets
from airshed.llm.frames import range_partition, row_struct, sanitize_text
from airshed.sources.files import Folder
from airshed.sources.scratch import stored

# Bytes stored per document in addition to its text: an id and a length.
RECORD_OVERHEAD = 16


def record_size(overhead: int = RECORD_OVERHEAD) -> Column:
    """Return the UTF-8 byte length of ``text`` plus ``overhead``."""
    return octet_length(sanitize_text()).cast("long") + overhead


def prefix_sums(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> tuple[DataFrame, int]:
    """Return ``df`` with prefix sums and row numbers added, along with the total ``size``.

    ``before`` is the exclusive prefix sum of ``size``, and ``number`` is the zero-based row number.
    Rows are range-partitioned by ``order_by`` and materialized so that partition boundaries can't
    change between passes. Only per-partition totals are collected to the driver; each partition
    then computes its own running sum.
    """
    partitioned_df = stored(
        range_partition(df, *order_by).withColumn("part", spark_partition_id())
    )
    partition_totals = (
        partitioned_df.groupBy("part").agg(F.sum("size"), count("*")).collect()
    )
    partition_ids, sizes, counts = (
        np.array(sorted(partition_totals), np.int64).reshape(-1, 3).T
    )
    partition_offsets = pa.table(
        {
            "part": partition_ids,
            "before": sizes_to_offsets(sizes)[:-1],
            "number": sizes_to_offsets(counts)[:-1],
        }
    )

    running_window = (
        Window.partitionBy("part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined_df = partitioned_df.join(
        broadcast(df.sparkSession.createDataFrame(partition_offsets)), "part"
    )
    cumulative_df = joined_df.withColumns(
        {
            "before": col("before") + F.sum("size").over(running_window) - col("size"),
            "number": col("number") + row_number().over(running_window) - 1,
        }
    )
    return cumulative_df.drop("part"), int(sizes.sum())


def assign_shards(
    docs: DataFrame, num_shards: int, size: Column | None = None
) -> DataFrame:
    """Return each document as a ``row`` struct with its ``size``, ``shard`` and ``slot``.

    Documents are ordered by ``doc_id`` and their total size is divided into equal ranges. Each
    document is assigned to the shard containing its midpoint, so every shard is within one document
    of the mean size. ``slot`` is a consecutive index within the shard. ``size`` defaults to
    :func:`record_size`, which counts the overhead even for null or empty text.

    Documents are never split, so a very long document or too few documents can leave shards empty.
    Null ids sort last. Rows with the same id, including exact duplicates, get distinct slots in
    ascending size order. All input columns are preserved regardless of name, and empty input
    returns no rows.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    size = coalesce(record_size() if size is None else size, lit(0)).cast("long")
    sized_df = docs.select("doc_id", size.alias("size"), row_struct())
    cumulative_df, total_size = prefix_sums(
        sized_df, [asc_nulls_last("doc_id"), "size"]
    )

    midpoint_shard = expr(
        f"CAST(2 * before + size AS DECIMAL(25)) * {num_shards} DIV {2 * max(total_size, 1)}"
    )
    sharded_df = cumulative_df.withColumn(
        "shard", least(midpoint_shard, lit(num_shards - 1)).cast("int")
    )
    # One row per shard, so small enough to broadcast.
    shard_starts_df = sharded_df.groupBy("shard").agg(F.min("number").alias("first"))
    slot = (col("number") - col("first")).alias("slot")
    return sharded_df.join(broadcast(shard_starts_df), "shard").select(
        "row", "size", "shard", slot
    )


def write_shards(docs: DataFrame, folder: Folder, num_shards: int) -> None:
    """Write the output of :func:`assign_shards` as a new Parquet dataset partitioned by ``shard``.

    Multiple tasks write to each ``shard=N`` directory. The files contain ``slot`` and the input
    columns, except any input columns named ``shard`` or ``slot``.
    """
    sharded_df = assign_shards(docs.drop("shard", "slot"), num_shards).select(
        "shard", "slot", "row.*"
    )
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder.path
    )

"""Grouped operations that tolerate data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from airshed.functions.columns import ColumnOrName
from airshed.sources.scratch import materialize

# Target on-disk bytes per task in :func:`spread`, roughly 700,000 lake readings.
TASK_BYTES = 8 * 2**20
# Capped because size estimates may include unread directories. Raise shuffle partitions for more.
_MAX_TASKS = 4096
# Estimates above this threshold mean the size is unknown.
_UNKNOWN_SIZE_BYTES = 2**56


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` fits in a single :func:`spread` task."""
    return _estimate_size_bytes(df) <= TASK_BYTES


def spread(df: DataFrame, *key: str, like: DataFrame | None = None) -> DataFrame:
    """Repartition ``df`` by ``key``, scaling the partition count with the input size.

    This limits per-task memory for a subsequent aggregation, window or join on that key. The count
    is based on the on-disk size of ``df``, or of its source table ``like``, without reading any
    rows. Inputs that are small or of unknown size are left to adaptive query execution.
    """
    spark = df.sparkSession
    size_bytes = _estimate_size_bytes(df if like is None else like)
    if not TASK_BYTES < size_bytes < _UNKNOWN_SIZE_BYTES:
        return df.repartition(*key)
    max_partitions = max(
        _MAX_TASKS, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    num_partitions = max(
        min(-(-size_bytes // TASK_BYTES), max_partitions),
        spark.sparkContext.defaultParallelism,
    )
    return df.repartition(num_partitions, *key)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    count: int,
) -> DataFrame:
    """Return the first ``count`` rows per group. Spark pushes the limit below the shuffle."""
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("rank", rank).filter(col("rank") <= count).drop("rank")


def join_skewed_aggregate(
    df: DataFrame, agg_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Join ``df`` to an aggregate on its grouping key, allowing Spark to split skewed partitions.

    The aggregate is materialized because Spark cannot apply its skew join optimization while one
    side retains the partitioning of its aggregation.
    """
    return df.join(materialize(agg_df), list(key))

"""Order-dependent operations, partitioned into time chunks so no task sorts a whole sequence."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    unix_seconds,
    when,
)

from airshed.functions.clock import HOUR


def with_row_number(
    df: DataFrame,
    order_col: str,
    chunk_expr: Column,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number ordered by ``order_col``, globally or within each ``by`` group.

    ``chunk_expr`` must be non-decreasing in ``order_col``. Chunks are numbered in parallel and
    then offset, so the group-wide window only processes one row count per chunk.
    """
    chunk_key = [*by, "chunk"]
    chunked = df.withColumn("chunk", chunk_expr)
    cumulative_size = F.sum("size").over(Window.partitionBy(*by).orderBy("chunk"))
    offsets = (
        chunked.groupBy(chunk_key)
        .agg(count(order_col).alias("size"))
        .select(*chunk_key, (cumulative_size - col("size")).alias("offset"))
    )
    return (
        chunked.withColumn(
            output_col,
            row_number().over(Window.partitionBy(chunk_key).orderBy(order_col)),
        )
        .join(offsets, chunk_key)
        .select(*df.columns, (col("offset") + col(output_col)).alias(output_col))
    )


def collapse_station_runs(
    readings: DataFrame,
    same: Sequence[str],
    max_cols: Sequence[str] = (),
    wanted: Column | None = None,
    chunk_seconds: int = HOUR,
) -> DataFrame:
    """Collapse each station's consecutive readings with equal ``same`` columns into runs.

    ``readings`` must be unique on ``uid`` and ``measured_at``. Each run has ``first_at``,
    ``last_at``, a ``readings`` count, the maximum of each column in ``max_cols``, and ``next_at``,
    the start of the next run. Only runs matching the ``wanted`` predicate are returned.

    Runs are detected per station and time chunk. Only a chunk's first and last runs can cross its
    boundaries, so the station-wide window processes at most two rows per chunk.
    """
    single_reading_runs = readings.select(
        "uid",
        floor(unix_seconds("measured_at") / chunk_seconds).alias("chunk"),
        *same,
        *max_cols,
        col("measured_at").alias("first_at"),
        col("measured_at").alias("last_at"),
        lit(None).cast("timestamp").alias("next_at"),
        lit(1).alias("readings"),
    )
    partial_runs = _merge_partial_runs(single_reading_runs, same, max_cols)
    is_interior = (col("run") > 1) & col("next_at").isNotNull()
    wanted = lit(True) if wanted is None else wanted
    # Interior runs are complete and keep their chunk; boundary runs are merged in a null chunk.
    regrouped = partial_runs.filter(~is_interior | wanted).withColumn(
        "chunk", when(is_interior, col("chunk"))
    )
    return (
        _merge_partial_runs(regrouped, same, max_cols)
        .filter(wanted)
        .drop("chunk", "run")
    )


def _merge_partial_runs(
    partial_runs: DataFrame, same: Sequence[str], max_cols: Sequence[str]
) -> DataFrame:
    """Merge each partial run into its predecessor if that has equal values and no ``next_at``."""
    chunk_window = Window.partitionBy("uid", "chunk").orderBy("first_at")
    run_values = struct(*same)
    open_run_values = when(col("next_at").isNull(), run_values)
    flagged = partial_runs.withColumns(
        {
            "starts": ~run_values.eqNullSafe(lag(open_run_values).over(chunk_window)),
            "next_at": coalesce("next_at", lead("first_at").over(chunk_window)),
        }
    )
    running_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        flagged.withColumn("run", count_if("starts").over(running_window))
        .groupBy("uid", "chunk", "run", *same)
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            max_by("next_at", "last_at").alias("next_at"),
            F.sum("readings").alias("readings"),
            *(F.max(col_name).alias(col_name) for col_name in max_cols),
        )
    )

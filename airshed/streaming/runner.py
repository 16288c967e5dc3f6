"""Helpers for starting streaming queries and replaying stored data through them."""

from collections.abc import Callable, Iterable
from itertools import pairwise
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airshed.session import configured, is_local_mode
from airshed.sources.files import Folder
from airshed.sources.sinks import MicroBatch

Part = TypeVar("Part")

DEFAULT_INTERVAL = "10 seconds"
# Pass as the interval to process all available data and then stop.
TRIGGER_ONCE = "once"

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def start_writer(
    writer: DataStreamWriter, checkpoint: Folder, interval: str
) -> StreamingQuery:
    """Start a query from its checkpoint, triggering a micro-batch every ``interval``."""
    spark, settings = checkpoint.spark, {}
    if interval == TRIGGER_ONCE:
        # Skip no-data micro-batches; expired state can be evicted during the next run.
        settings["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
    if is_local_mode(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        # State partitions are never coalesced, and Spark's default of 200 is meant for a cluster.
        settings[_SHUFFLE_PARTITIONS_KEY] = str(spark.sparkContext.defaultParallelism)
    trigger = (
        {"availableNow": True}
        if interval == TRIGGER_ONCE
        else {"processingTime": interval}
    )
    with configured(spark, settings):
        return (
            writer.option("checkpointLocation", checkpoint.path)
            .trigger(**trigger)
            .start()
        )


def start_foreach_batch(
    df: DataFrame,
    write_batch: Callable[[DataFrame, MicroBatch], None],
    checkpoint: Folder,
    interval: str,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` on each micro-batch of ``df``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, MicroBatch(query_id, batch_id))

    writer = df.writeStream.outputMode(mode).foreachBatch(process_batch)
    return start_writer(writer, checkpoint, interval)


def split_by_arrival(df: DataFrame, arrival: Column, num_parts: int) -> list[DataFrame]:
    """Split ``df`` into consecutive, equal-width ranges of the integer column ``arrival``."""
    first, last = (
        bound or 0 for bound in df.agg(F.min(arrival), F.max(arrival)).first()
    )
    boundaries = [
        first + (last + 1 - first) * i // num_parts for i in range(num_parts + 1)
    ]
    return [
        df.filter(arrival.between(start, end - 1))
        for start, end in pairwise(boundaries)
    ]


def replay(
    parts: Iterable[Part],
    publish: Callable[[Part], None],
    *consumers: Callable[[], StreamingQuery]
) -> None:
    """Publish the parts in order, letting consumers catch up from their checkpoints after each."""
    for part in parts:
        publish(part)
        for start_consumer in consumers:
            start_consumer().awaitTermination()

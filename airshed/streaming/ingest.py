"""The live chain: polls into the topic, and the topic into station tables."""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from airshed import schemas
from airshed.operators.messages import (
    LIVE_HOURS,
    decode_messages,
    encode_messages,
    is_timely,
    message_rejection_reason,
)
from airshed.operators.polls import reported_items
from airshed.schemas import STATION_COLUMNS
from airshed.session import cached, run_concurrently
from airshed.sources.connector import ExternalTable
from airshed.sources.files import Folder
from airshed.sources.sinks import AppendTable, MicroBatch
from airshed.sources.topic import Topic
from airshed.streaming.runner import DEFAULT_INTERVAL, start_foreach_batch, start_writer

# An outside station table also notes which micro-batch sent a row. Other writers leave that null.
EXTERNAL_STATION_READING_SCHEMA = f"{schemas.STATION_READING_SCHEMA}, delivery STRING"


def station_table(folder: Folder) -> AppendTable:
    """An append-only table of station readings."""
    return AppendTable(folder, schemas.STATION_READING_SCHEMA, dated_by="measured_at")


def set_aside_table(folder: Folder) -> AppendTable:
    """A table of messages that were set aside, with their original bytes and the ``reason``."""
    return AppendTable(
        folder, f"{schemas.MESSAGE_SCHEMA}, reason STRING", dated_by="sent_at"
    )


def deduplicate_on_time_messages(decoded: DataFrame, *columns: str) -> DataFrame:
    """The first of each combination of ``columns`` and ``measured_at`` among timely messages.

    Messages arrive in the order they were sent, and a timely one is at most six hours old. So none
    falls behind a watermark just over six hours back, and older state can go.

    Streaming deduplication has no step before its shuffle, so a flood of one message would reach a
    single task whole. Copies that were read together are therefore dropped first.
    """

    def drop_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    timely = decoded.filter(is_timely()).select("measured_at", *columns)
    return (
        timely.mapInArrow(drop_copies, timely.schema)
        .withWatermark("measured_at", f"{LIVE_HOURS} hours 1 second")
        .dropDuplicates()
    )


def start_producer(
    feeds: list[DataFrame],
    topic: Topic,
    checkpoint: Folder,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Merge the regional feeds' streams of polls into one topic. Repeats stay."""
    messages = encode_messages(reported_items(reduce(DataFrame.unionByName, feeds)))
    return start_writer(topic.writer(messages), checkpoint, interval)


def start_consumer(
    messages: DataFrame,
    table: AppendTable,
    checkpoint: Folder,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Append one row per message to the station table: late, repeated and unreadable ones too."""
    readings = decode_messages(messages).select(*STATION_COLUMNS)
    return start_foreach_batch(readings, table.write, checkpoint, interval)


def start_outside_consumer(
    messages: DataFrame,
    table: ExternalTable,
    checkpoint: Folder,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Like :func:`start_consumer`, into a table that can only be read and appended to.

    Only the first micro-batch after a start can be a repeated one. It sends just those of its
    rows that the table doesn't have under its ``delivery``.
    """
    may_repeat = True

    def send(readings: DataFrame, batch: MicroBatch) -> None:
        nonlocal may_repeat
        delivery = f"{batch.query}/{batch.number}"
        rows = readings.withColumn("delivery", lit(delivery))
        if may_repeat:
            arrived = table.read().filter(col("delivery") == delivery)
            rows, may_repeat = (
                rows if arrived.isEmpty() else rows.exceptAll(arrived)
            ), False
        table.append(rows)

    readings = decode_messages(messages).select(*STATION_COLUMNS)
    return start_foreach_batch(readings, send, checkpoint, interval)


def start_dead_letter_split(
    messages: DataFrame,
    usable: AppendTable,
    dead_letters: AppendTable,
    checkpoint: Folder,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Put each message into one of two tables: its reading, or its bytes and its first fault."""
    checked = decode_messages(messages).withColumn("reason", message_rejection_reason())
    return _start_split_stream(checked, usable, dead_letters, checkpoint, interval)


def start_deduplication(
    messages: DataFrame,
    readings: AppendTable,
    untimely: AppendTable,
    checkpoint: Folder,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Append each distinct timely reading once, and set the other messages aside."""
    decoded = decode_messages(messages)
    distinct = deduplicate_on_time_messages(
        decoded, "uid", "lat", "lon", "aqi", "station"
    )
    reason = (
        when(col("measured_at").isNull(), "bad_time")
        .when(col("measured_at") > col("sent_at"), "future_time")
        .otherwise("late")
    )
    others = decoded.filter(~is_timely()).select(
        *messages.columns, reason.alias("reason")
    )
    both = distinct.unionByName(others, allowMissingColumns=True)
    return _start_split_stream(both, readings, untimely, checkpoint, interval)


def _start_split_stream(
    rows: DataFrame,
    kept: AppendTable,
    aside: AppendTable,
    checkpoint: Folder,
    interval: str,
) -> StreamingQuery:
    def write(batch_rows: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_rows):
            readings = batch_rows.filter("reason IS NULL").select(*STATION_COLUMNS)
            others = batch_rows.filter("reason IS NOT NULL").drop(
                "readable", *STATION_COLUMNS
            )
            run_concurrently(
                batch_rows.sparkSession,
                lambda: kept.write(readings, batch),
                lambda: aside.write(others, batch),
            )

    return start_foreach_batch(rows, write, checkpoint, interval)

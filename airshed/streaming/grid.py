"""Streaming grid aggregations and joins that accept arbitrarily late data.

A watermark cannot bound their state, so their input is stored in date-partitioned journals whose
micro-batches are periodically compacted. Each micro-batch lists only the affected days, reads only
the affected hours and processes only the affected cells.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    floor,
    greatest,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from airshed.functions.clock import HOUR, epoch_hour, hour_of_day, hour_start
from airshed.functions.geo import snap_to_grid
from airshed.operators.lattice import filter_on_grid
from airshed.operators.messages import decode_messages
from airshed.operators.readings import collect_distinct_days
from airshed.operators.records import timestamp_reject_reason
from airshed.operators.star import build_fact, daily_means
from airshed.operators.stations import get_geolocated_readings
from airshed.schemas import MESSAGE_KEY, POINT_COLUMNS
from airshed.session import cached, run_concurrently
from airshed.sources.files import Folder
from airshed.sources.lake import Lake
from airshed.sources.scratch import materialize
from airshed.sources.sinks import AppendTable, MicroBatch, UpsertTable
from airshed.sources.warehouse import Warehouse
from airshed.streaming.runner import DEFAULT_INTERVAL, start_foreach_batch

_CELL_HOUR_KEY = ["hour_start", "cell_lat", "cell_lon"]
_CELL_HOUR_FIELDS = "hour_start TIMESTAMP, cell_lat DOUBLE, cell_lon DOUBLE"
_MESSAGE_FIELDS = """
    msg_partition INT, msg_offset BIGINT, uid STRING, measured_at TIMESTAMP, aqi STRING
"""
_PAIR_SCHEMA = """
    msg_partition INT, msg_offset BIGINT, load_id BIGINT, uid STRING, measured_at TIMESTAMP,
    aqi STRING, pm2_5 DOUBLE
"""


def _with_cell_hour(readings: DataFrame) -> DataFrame:
    cell_columns = {f"cell_{axis}": snap_to_grid(axis) for axis in POINT_COLUMNS}
    hour = hour_start(epoch_hour(unix_seconds("measured_at")))
    return readings.withColumns({"hour_start": hour, **cell_columns})


class _CellHourJournal:
    """An append-only log by cell and hour. Stores the hour of day for Parquet data skipping."""

    def __init__(self, folder: Folder, fields: str, fold_every: int) -> None:
        schema = f"{_CELL_HOUR_FIELDS}, {fields}, hour INT"
        self._table = AppendTable(folder, schema, "hour_start", fold_every=fold_every)

    def write(self, df: DataFrame, batch: MicroBatch, many_days: bool = False) -> None:
        self._table.write(
            df.withColumn("hour", hour_of_day(_start_epoch_hour())), batch, many_days
        )

    def recall(self, keys: DataFrame) -> DataFrame:
        """Read all rows matching the cell-hour ``keys``, with the ``batch`` that wrote each."""
        time_aggs = collect_set(floor(_start_epoch_hour() / 24)), collect_set(
            hour_of_day(_start_epoch_hour())
        )
        days, hours = keys.agg(*time_aggs).first()
        df = self._table.with_batches(days).filter(col("hour").isin(hours)).drop("hour")
        return df.join(keys, _CELL_HOUR_KEY, "left_semi")


def _get_affected_cell_hours(df: DataFrame) -> DataFrame:
    return materialize(df.select(_CELL_HOUR_KEY).distinct())


def _start_epoch_hour() -> Column:
    return epoch_hour(unix_seconds("hour_start"))


def cell_table(folder: Folder) -> UpsertTable:
    """Return the sink table for :func:`start_cell_index`."""
    fields = "readings BIGINT, stations BIGINT, mean_aqi DOUBLE, max_aqi DOUBLE"
    return UpsertTable(
        folder, f"{_CELL_HOUR_FIELDS}, {fields}", _CELL_HOUR_KEY, dated_by="hour_start"
    )


def start_cell_index(
    messages: DataFrame,
    table: UpsertTable,
    checkpoint: Folder,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain hourly AQI statistics per grid cell from deduplicated station readings."""
    fields = "uid STRING, measured_at TIMESTAMP, lat DOUBLE, lon DOUBLE, aqi DOUBLE"
    journal = _CellHourJournal(checkpoint / "readings", fields, table.fold_every)

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df):
            journal.write(batch_df, batch)
            affected_keys = _get_affected_cell_hours(batch_df)
        cell_stats = (
            journal.recall(affected_keys)
            .drop("batch")
            .distinct()
            .groupBy(_CELL_HOUR_KEY)
            .agg(
                count("*").alias("readings"),
                count_distinct("uid").alias("stations"),
                avg("aqi").alias("mean_aqi"),
                F.max("aqi").alias("max_aqi"),
            )
        )
        table.write(cell_stats, batch)

    readings = _with_cell_hour(get_geolocated_readings(decode_messages(messages)))
    return start_foreach_batch(readings, write_batch, checkpoint, interval)


def pair_table(folder: Folder) -> AppendTable:
    """Return the sink table for :func:`start_grid_pairing`."""
    return AppendTable(folder, _PAIR_SCHEMA, dated_by="measured_at")


def start_grid_pairing(
    messages: DataFrame,
    readings: DataFrame,
    table: AppendTable,
    checkpoint: Folder,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Join each message to every version of its cell's grid reading at the start of its hour.

    Each pair is appended by the first micro-batch in which both sides are available.
    """
    message_journal = _CellHourJournal(
        checkpoint / "messages", _MESSAGE_FIELDS, table.fold_every
    )
    grid_journal = _CellHourJournal(
        checkpoint / "grid", "load_id BIGINT, pm2_5 DOUBLE", table.fold_every
    )
    message_columns = (*MESSAGE_KEY, "uid", "measured_at", "aqi")

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df):
            affected_keys = _get_affected_cell_hours(batch_df)
            messages_df = batch_df.filter("uid IS NOT NULL").drop("load_id", "pm2_5")
            grid_df = batch_df.filter("uid IS NULL").drop(*message_columns)
            run_concurrently(
                batch_df.sparkSession,
                lambda: message_journal.write(messages_df, batch),
                lambda: grid_journal.write(grid_df, batch, many_days=True),
            )
        candidates = message_journal.recall(affected_keys)
        grid_versions = (
            grid_journal.recall(_get_affected_cell_hours(candidates))
            .groupBy(*_CELL_HOUR_KEY, "load_id", "pm2_5")
            .agg(F.min("batch").alias("first_batch"))
        )
        is_new_pair = greatest("batch", "first_batch") == batch.number
        pairs = candidates.join(grid_versions, _CELL_HOUR_KEY).filter(is_new_pair)
        table.write(pairs.select(*message_columns, "load_id", "pm2_5"), batch)

    geolocated = decode_messages(messages).dropna(
        subset=["uid", "measured_at", *POINT_COLUMNS]
    )
    station_stream = _with_cell_hour(geolocated).select(
        *_CELL_HOUR_KEY, *message_columns
    )
    grid_stream = (
        filter_on_grid(readings)
        .filter(timestamp_reject_reason().isNull() & (col("dt") % HOUR == 0))
        .select(timestamp_seconds("dt"), *POINT_COLUMNS, "load_id", "pm2_5")
        .toDF(*_CELL_HOUR_KEY, "load_id", "pm2_5")
    )
    combined = station_stream.unionByName(grid_stream, allowMissingColumns=True)
    return start_foreach_batch(combined, write_batch, checkpoint, interval)


def start_daily_means(
    lake: Lake,
    warehouse: Warehouse,
    checkpoint: Folder,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Update the warehouse's daily means as files land in the lake.

    No separate journal is needed: affected days are fully recomputed from the lake, which
    correctly handles revisions, duplicates and replayed micro-batches.
    """

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        means = daily_means(build_fact(lake.on(collect_distinct_days(batch_df))))
        warehouse.replace_daily_means(means, run_number=batch.number)

    return start_foreach_batch(
        lake.stream().select("dt"), write_batch, checkpoint, interval
    )

"""Job entry points that take storage locations and are called by a scheduler.

Streaming commands trigger a micro-batch every ``interval``. With ``once``, they process all
available data and stop. Data source options are passed as NAME=VALUE. For commands that only read
the warehouse, ``warehouse`` is either its directory or a template with a {table} placeholder,
read through the ``format`` connector.
"""

from datetime import UTC, date, datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from airshed import schemas
from airshed.functions.geo import DEFAULT_GRID, Grid, Point
from airshed.functions.keys import date_id_of
from airshed.jobs import warehouse as warehouse_jobs
from airshed.jobs.checks import run_checkpoint
from airshed.jobs.extract import extract_history
from airshed.jobs.load import compact_lake, load_staged, merge_responses
from airshed.jobs.nightly import run_nightly
from airshed.jobs.stations import backfill_station_log, publish_polls
from airshed.jobs.sync import sync_pending_days
from airshed.models import forecast as forecaster
from airshed.models.examples import training_examples
from airshed.operators import history, live, quality, reports
from airshed.operators.messages import LIVE_HOURS
from airshed.operators.readings import filter_point
from airshed.operators.records import parse_record_values
from airshed.operators.star import StarSchema
from airshed.sources.connector import open_external_table
from airshed.sources.files import Folder
from airshed.sources.lake import Lake
from airshed.sources.staging import Staging
from airshed.sources.state import JobState
from airshed.sources.tables import Table
from airshed.sources.topic import StartingOffsets, Topic, open_topic
from airshed.sources.warehouse import ExternalWarehouse, Warehouse, export_star, run_sql
from airshed.streaming import alerts, grid, health, ingest, stations
from airshed.streaming.runner import DEFAULT_INTERVAL

View = Literal["log", "latest", "sliding", "sessions", "alerts", "cells"]
StreamTable = Literal[View, "set-aside", "excesses", "pairs"]

_VIEW_HANDLERS = {
    "log": (ingest.start_consumer, ingest.station_table),
    "latest": (stations.start_latest_readings, stations.latest_table),
    "sliding": (stations.start_sliding_statistics, stations.sliding_table),
    "sessions": (stations.start_sessions, stations.session_table),
    "alerts": (alerts.start_alerts, alerts.AlertTable),
    "cells": (grid.start_cell_index, grid.cell_table),
}
_TABLE_FACTORIES = {
    view: open_table for view, (_, open_table) in _VIEW_HANDLERS.items()
} | {
    "set-aside": ingest.set_aside_table,
    "excesses": stations.excess_table,
    "pairs": grid.pair_table,
}


def _read_landing_folder(folder: Folder, schema: str) -> DataFrame:
    return folder.spark.read.schema(schema).parquet(folder.path)


def _parse_key_value_pairs(pairs: list[str] | None) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in pairs or [])


def _read_star_schema(
    spark: SparkSession, warehouse: str, format: str, options: list[str] | None
) -> StarSchema:
    template = warehouse if "{table}" in warehouse else f"{warehouse}/{{table}}"
    return ExternalWarehouse(
        spark, template, format, _parse_key_value_pairs(options)
    ).read()


def _open_topic(spark: SparkSession, address: str, options: list[str] | None) -> Topic:
    return open_topic(spark, address, options=_parse_key_value_pairs(options))


def _utc_today() -> date:
    return datetime.now(UTC).date()


def plan_sweep(
    spark: SparkSession,
    responses: Folder,
    state: Folder,
    now: datetime | None = None,
    grid: Grid = DEFAULT_GRID,
) -> DataFrame:
    """List the time range to request for each grid point, starting at the stored fetch cursor."""
    responses_df = Table(responses, schemas.HISTORY_RESPONSE_SCHEMA).read()
    cursor = JobState(state).fetch_cursor.get()
    return history.plan_requests(responses_df, now or datetime.now(UTC), grid, cursor)


def extract(
    spark: SparkSession, responses: Folder, staging: Folder, state: Folder
) -> None:
    """Stage and validate readings from landed provider responses, then advance the fetch cursor."""
    extract_history(
        _read_landing_folder(responses, schemas.HISTORY_RESPONSE_SCHEMA),
        Staging(staging),
        JobState(state),
    )


def load(
    spark: SparkSession,
    staging: Folder,
    lake: Folder,
    state: Folder,
    newest_only: bool = False,
) -> None:
    """Load new JSON array or JSON Lines files from the staging directory into the lake."""
    load_staged(Staging(staging), Lake(lake), JobState(state), newest_only)


def merge(spark: SparkSession, responses: Folder, lake: Folder, state: Folder) -> None:
    """Merge newly landed provider responses directly into the lake's daily partitions."""
    merge_responses(
        _read_landing_folder(responses, schemas.HISTORY_RESPONSE_SCHEMA),
        Lake(lake),
        JobState(state),
    )


def compact(
    spark: SparkSession, lake: Folder, days: list[date] | None = None
) -> DataFrame:
    """Compact the lake's daily partitions, removing duplicate and superseded readings."""
    return compact_lake(Lake(lake), days)


def check(
    spark: SparkSession, staging: Folder, lake: Folder, results: Folder
) -> DataFrame:
    """Validate the staged files with the extract suite and the lake with the load suite."""
    staged_df = parse_record_values(Staging(staging).records())
    checks = [
        (staged_df, quality.EXTRACT_SUITE),
        (Lake(lake).read(), quality.LOAD_SUITE),
    ]
    return run_checkpoint(checks, results)


def build(
    spark: SparkSession,
    lake: Folder,
    warehouse: Folder,
    format: str = "parquet",
    options: list[str] | None = None,
    state: Folder | None = None,
    start: date | None = None,
) -> None:
    """Build the warehouse in full, or incrementally from ``start`` or the stored cursor."""
    job_state = JobState(state) if state else None
    target = Warehouse(warehouse, format, _parse_key_value_pairs(options))
    warehouse_jobs.build_pending_days(
        Lake(lake), target, job_state, start, today=_utc_today()
    )


def refresh(
    spark: SparkSession,
    lake: Folder,
    warehouse: Folder,
    state: Folder,
    built_at: datetime,
    format: str = "parquet",
    options: list[str] | None = None,
) -> DataFrame:
    """Reprocess days behind the cursor that received late or revised data since ``built_at``."""
    job_state, source = JobState(state), Lake(lake)
    source.recover()
    cutoff_load_id = warehouse_jobs.last_load_before(job_state.lineage.read(), built_at)
    target = Warehouse(warehouse, format, _parse_key_value_pairs(options))
    cursor = job_state.date_cursor.get()
    return warehouse_jobs.refresh_late_loads(
        source.read(), target, cutoff_load_id, cursor
    )


def nightly(spark: SparkSession, responses: Folder, home: Folder) -> DataFrame:
    """Load new provider responses into staging, lake and warehouse, resuming an interrupted run."""
    return run_nightly(
        _read_landing_folder(responses, schemas.HISTORY_RESPONSE_SCHEMA),
        home,
        _utc_today(),
    )


def export(
    spark: SparkSession,
    warehouse: Folder,
    target: str,
    format: str = "parquet",
    target_format: str = "parquet",
    options: list[str] | None = None,
) -> DataFrame:
    """Export the four warehouse tables, overwriting the target, and report its row counts.

    ``target`` is a template with a {table} placeholder.
    """
    return export_star(
        Warehouse(warehouse, format).read(),
        target,
        target_format,
        _parse_key_value_pairs(options),
    )


def sync(
    spark: SparkSession,
    lake: Folder,
    target: str,
    state: Folder,
    format: str = "parquet",
    options: list[str] | None = None,
) -> DataFrame:
    """Append new days from the lake to an external warehouse.

    ``target`` is a template with a {table} placeholder. Use TABLE:NAME=VALUE for per-table options.
    """
    external_warehouse = ExternalWarehouse(
        spark, target, format, _parse_key_value_pairs(options)
    )
    row_counts = sync_pending_days(
        Lake(lake), external_warehouse, JobState(state), today=_utc_today()
    )
    return spark.createDataFrame(
        list(row_counts), "table_name STRING, rows_sent BIGINT"
    )


def sql(
    spark: SparkSession,
    warehouse: str,
    text: str,
    parameters: list[str] | None = None,
    format: str = "parquet",
    options: list[str] | None = None,
) -> DataFrame:
    """Run SQL over the warehouse tables, with ``parameters`` bound as NAME=VALUE."""
    return run_sql(
        _read_star_schema(spark, warehouse, format, options),
        text,
        _parse_key_value_pairs(parameters),
    )


def daily_page(
    spark: SparkSession,
    warehouse: str,
    day: date,
    point: Point | None = None,
    statistics: bool = False,
    format: str = "parquet",
    options: list[str] | None = None,
) -> DataFrame:
    """Report hourly readings for a day, or an AQI summary if ``statistics`` is set."""
    star_schema = _read_star_schema(spark, warehouse, format, options)
    if not statistics:
        return reports.get_hourly_profile(star_schema, day, point)
    facts_df = star_schema.fact_air_quality.filter(col("date_id") == date_id_of(day))
    return reports.compute_daily_summary(filter_point(facts_df, point))


def monthly_page(
    spark: SparkSession,
    warehouse: str,
    year: int,
    month: int,
    point: Point | None = None,
    format: str = "parquet",
    options: list[str] | None = None,
) -> DataFrame:
    """Report daily averages for a month."""
    daily_avg_df = _read_star_schema(spark, warehouse, format, options).daily_avg
    return reports.build_monthly_report(daily_avg_df, year, month, point)


def yearly_page(
    spark: SparkSession,
    warehouse: str,
    year: int,
    point: Point | None = None,
    format: str = "parquet",
    options: list[str] | None = None,
) -> DataFrame:
    """Report monthly averages for a year."""
    return reports.build_yearly_report(
        _read_star_schema(spark, warehouse, format, options).daily_avg, year, point
    )


def live_page(
    spark: SparkSession,
    table: str,
    now: datetime | None = None,
    hours: float = LIVE_HOURS,
    frame: int | None = None,
    format: str | None = None,
    options: list[str] | None = None,
) -> DataFrame:
    """Report deduplicated readings for the last ``hours``, or one heatmap ``frame`` (1-based).

    ``table`` is the output of ``consume``, or of ``forward`` if ``format`` is given.
    """
    now = now or datetime.now(UTC)
    if format:
        schema = ingest.EXTERNAL_STATION_READING_SCHEMA
        readings_df = open_external_table(
            spark, table, schema, format, _parse_key_value_pairs(options)
        ).read()
    else:
        readings_df = ingest.station_table(Folder(spark, table)).read(
            live.trailing_days(now, hours)
        )
    if frame is None:
        return live.recent_readings(readings_df, now, hours)
    return live.heatmap_frame(readings_df, now, frame, hours)


def train(
    spark: SparkSession,
    warehouse: str,
    model: Folder,
    point: Point,
    month: int,
    format: str = "parquet",
    options: list[str] | None = None,
) -> DataFrame:
    """Train and save a forecast model for one point and calendar month, using all years of data."""
    facts_df = _read_star_schema(spark, warehouse, format, options).fact_air_quality
    training_result = forecaster.train_forecaster(
        training_examples(facts_df, month, point)
    )
    if training_result.model is None:
        raise ValueError(f"The warehouse has no examples at {point} in month {month}.")
    forecaster.save_forecaster(training_result.model, model)
    return training_result.report


def forecast(spark: SparkSession, model: Folder, day: date) -> DataFrame:
    """Predict hourly AQI for a day using the latest saved model."""
    saved_model = forecaster.load_forecaster(model)
    if saved_model is None:
        raise FileNotFoundError(f"No forecaster is saved in {model.path}.")
    return forecaster.forecast_day(spark, saved_model, day)


def publish(
    spark: SparkSession,
    polls: Folder,
    topic: str,
    topic_options: list[str] | None = None,
) -> None:
    """Publish landed station polls to a topic (kafka://host:port/name or a directory)."""
    publish_polls(
        _read_landing_folder(polls, schemas.STATION_POLL_SCHEMA),
        _open_topic(spark, topic, topic_options),
    )


def backfill(
    spark: SparkSession,
    topic: str,
    table: Folder,
    topic_options: list[str] | None = None,
) -> DataFrame:
    """Backfill the station table with missing readings from the topic."""
    messages_df = _open_topic(spark, topic, topic_options).read()
    return backfill_station_log(messages_df, ingest.station_table(table))


def produce(
    spark: SparkSession,
    feeds: list[str],
    topic: str,
    checkpoint: Folder,
    health_table: Folder | None = None,
    topic_options: list[str] | None = None,
    interval: str = DEFAULT_INTERVAL,
) -> list[StreamingQuery]:
    """Stream polls from each feed's landing directory to the topic and monitor feed health.

    ``health_table`` defaults to the ``health`` subdirectory of the checkpoint.
    """
    poll_streams = [
        Table(Folder(spark, feed), schemas.STATION_POLL_SCHEMA).stream()
        for feed in feeds
    ]
    health_sink = health.FeedHealth(health_table or checkpoint / "health")
    return [
        ingest.start_producer(
            poll_streams, _open_topic(spark, topic, topic_options), checkpoint, interval
        ),
        health.start_feed_health(
            poll_streams, health_sink, checkpoint / "monitor", interval
        ),
    ]


def feed_health(
    spark: SparkSession, health_table: Folder, failures: bool = False
) -> DataFrame:
    """Report hourly health per feed, or polls that produced no message if ``failures`` is set."""
    table = health.FeedHealth(health_table)
    return table.failures.read() if failures else table.read()


def consume(
    spark: SparkSession,
    topic: str,
    table: Folder,
    checkpoint: Folder,
    view: View = "log",
    start: StartingOffsets | None = None,
    topic_options: list[str] | None = None,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Stream the topic into the station table or another materialized ``view``.

    If ``start`` is omitted, a new checkpoint starts at the earliest offsets for a file-based topic
    and at the latest offsets for Kafka.
    """
    messages_df = _open_topic(spark, topic, topic_options).stream_from(
        start, checkpoint
    )
    start_query, open_table = _VIEW_HANDLERS[view]
    return start_query(messages_df, open_table(table), checkpoint, interval)


def forward(
    spark: SparkSession,
    topic: str,
    table: str,
    checkpoint: Folder,
    start: StartingOffsets = "latest",
    topic_format: str = "parquet",
    topic_options: list[str] | None = None,
    format: str = "parquet",
    options: list[str] | None = None,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Stream the topic into an external station table, using only reads and appends."""
    source = open_topic(
        spark, topic, topic_format, _parse_key_value_pairs(topic_options)
    )
    target = open_external_table(
        spark,
        table,
        ingest.EXTERNAL_STATION_READING_SCHEMA,
        format,
        _parse_key_value_pairs(options),
    )
    messages_df = source.stream_from(start, checkpoint)
    return ingest.start_outside_consumer(messages_df, target, checkpoint, interval)


def read_view(
    spark: SparkSession,
    table: Folder,
    view: StreamTable = "log",
    checkpoint: Folder | None = None,
) -> DataFrame:
    """Read a streaming query's output table. The sessions view also requires its ``checkpoint``."""
    if view != "sessions":
        return _TABLE_FACTORIES[view](table).read()
    if checkpoint is None:
        raise ValueError(
            "Open sessions are in the stream's state, so name its checkpoint."
        )
    return stations.get_all_sessions(stations.session_table(table), checkpoint)


def split(
    spark: SparkSession,
    topic: str,
    table: Folder,
    set_aside: Folder,
    checkpoint: Folder,
    keep: Literal["usable", "distinct"] = "usable",
    topic_options: list[str] | None = None,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Stream readings into a table, routing rejected ones to the ``set_aside`` dead-letter table.

    ``keep`` selects valid readings (``usable``) or deduplicated, on-time readings (``distinct``).
    """
    start_query = (
        ingest.start_dead_letter_split
        if keep == "usable"
        else ingest.start_deduplication
    )
    sinks = ingest.station_table(table), ingest.set_aside_table(set_aside)
    return start_query(
        _open_topic(spark, topic, topic_options).stream(), *sinks, checkpoint, interval
    )


def flag_excesses(
    spark: SparkSession,
    topic: str,
    log: Folder,
    table: Folder,
    checkpoint: Folder,
    topic_options: list[str] | None = None,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Stream messages that exceed their station's baseline AQI from the ``log`` station table."""
    messages_df = _open_topic(spark, topic, topic_options).stream()
    history_df = ingest.station_table(log).read()
    sink = stations.excess_table(table)
    return stations.start_baseline_excesses(
        messages_df, history_df, sink, checkpoint, interval
    )


def pair_with_grid(
    spark: SparkSession,
    topic: str,
    lake: Folder,
    table: Folder,
    checkpoint: Folder,
    topic_options: list[str] | None = None,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Join the station message and grid reading streams on grid cell and hour."""
    streams = _open_topic(spark, topic, topic_options).stream(), Lake(lake).stream()
    return grid.start_grid_pairing(
        *streams, grid.pair_table(table), checkpoint, interval
    )


def follow_lake(
    spark: SparkSession,
    lake: Folder,
    warehouse: Folder,
    checkpoint: Folder,
    format: str = "parquet",
    options: list[str] | None = None,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Update the warehouse's daily averages as new files land in the lake."""
    target = Warehouse(warehouse, format, _parse_key_value_pairs(options))
    return grid.start_daily_means(Lake(lake), target, checkpoint, interval)


COMMANDS = (
    plan_sweep,
    extract,
    load,
    merge,
    compact,
    check,
    build,
    refresh,
    nightly,
    export,
    sync,
    sql,
    daily_page,
    monthly_page,
    yearly_page,
    live_page,
    train,
    forecast,
    publish,
    backfill,
    produce,
    feed_health,
    consume,
    forward,
    read_view,
    split,
    flag_excesses,
    pair_with_grid,
    follow_lake,
)

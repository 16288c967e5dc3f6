"""Named queries that replay source tables through the streaming jobs and return the final tables.

The input is delivered in batches, in its original arrival order. After each batch the job resumes
from its checkpoint, processes the available data and stops, so every query exercises a restart.
"""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.streaming import StreamingQuery

from airshed import schemas
from airshed.functions.clock import ensure_timezone
from airshed.operators.live import frame_sizes, recent_readings, trailing_days
from airshed.session import run_concurrently
from airshed.sources.connector import open_external_table
from airshed.sources.files import Folder
from airshed.sources.lake import Lake
from airshed.sources.scratch import create_scratch_folder, temporary_folder
from airshed.sources.tables import Table, read_table
from airshed.sources.topic import FolderTopic, filter_offset_range
from airshed.sources.warehouse import Warehouse
from airshed.streaming import alerts, grid, health, ingest, stations
from airshed.streaming.runner import TRIGGER_ONCE, split_by_arrival, replay

_NUM_REPLAY_BATCHES = 2


def _split_messages_into_batches(
    spark: SparkSession, data_dir: str, parts: int = _NUM_REPLAY_BATCHES
) -> list[DataFrame]:
    messages_df = read_table(spark, data_dir, "station_messages")
    return split_by_arrival(messages_df, unix_micros("sent_at"), parts)


def _split_readings_into_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    readings_df = read_table(spark, data_dir, "lake_readings")
    return split_by_arrival(readings_df, col("load_id"), _NUM_REPLAY_BATCHES)


def _replay_topic(
    home: Folder,
    data_dir: str,
    start: Callable[..., StreamingQuery],
    *arguments: object,
    parts: int = _NUM_REPLAY_BATCHES,
) -> None:
    """Replay the stored topic in batches through ``start(messages, *arguments, checkpoint, trigger)``."""
    topic = FolderTopic(home / "topic")
    replay(
        _split_messages_into_batches(home.spark, data_dir, parts),
        topic.publish,
        lambda: start(topic.stream(), *arguments, home / "checkpoint", TRIGGER_ONCE),
    )


def station_stream_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the full topic and return the station table, with one row per message."""
    work_dir = create_scratch_folder(spark, "consumer")
    table = ingest.station_table(work_dir / "stations")
    _replay_topic(work_dir, data_dir, ingest.start_consumer, table, parts=3)
    return table.read()


def station_feed_end_to_end_job(
    spark: SparkSession,
    data_dir: str,
    now: datetime = datetime(2025, 6, 14, 12, tzinfo=UTC),
) -> DataFrame:
    """Stream polls through the topic into the station table and return the live page's readings."""
    work_dir = create_scratch_folder(spark, "feed")
    landing_table = Table(
        work_dir / "polls", schemas.STATION_POLL_SCHEMA, partition_by=["feed"]
    )
    topic = FolderTopic(work_dir / "topic")
    table = ingest.station_table(work_dir / "stations")
    polls_df = read_table(spark, data_dir, "station_polls")
    replay(
        split_by_arrival(polls_df, unix_micros("polled_at"), _NUM_REPLAY_BATCHES),
        landing_table.append,
        lambda: ingest.start_producer(
            [landing_table.stream()], topic, work_dir / "producer", TRIGGER_ONCE
        ),
        lambda: ingest.start_consumer(
            topic.stream(), table, work_dir / "consumer", TRIGGER_ONCE
        ),
    )
    return recent_readings(table.read(trailing_days(now)), now)


def station_connector_live_job(
    spark: SparkSession,
    data_dir: str,
    attach_at: datetime = datetime(2025, 6, 11, 13, tzinfo=UTC),
) -> DataFrame:
    """Stream new messages into an external station table and return per-minute heatmap frame sizes.

    The table is seeded with the station log. A new consumer starts from the latest offsets as of
    ``attach_at``: in each partition, the offset of the first message sent at or after that time.
    """
    work_dir = create_scratch_folder(spark, "outside-consumer")
    topic = FolderTopic(work_dir / "topic")
    checkpoint = work_dir / "checkpoint"
    table = open_external_table(
        spark, (work_dir / "stations").path, ingest.EXTERNAL_STATION_READING_SCHEMA
    )
    messages_df = read_table(spark, data_dir, "station_messages")
    new_messages_by_partition = messages_df.filter(
        col("sent_at") >= ensure_timezone(attach_at)
    ).groupBy("msg_partition")
    start_offsets = dict(new_messages_by_partition.min("msg_offset").collect())
    run_concurrently(
        spark,
        lambda: table.append(read_table(spark, data_dir, "station_log")),
        lambda: topic.publish(filter_offset_range(messages_df, end=start_offsets)),
    )
    stream_df = topic.stream_from("latest", checkpoint)
    new_messages_df = filter_offset_range(messages_df, start=start_offsets).filter(
        col("msg_partition").isin(list(start_offsets))
    )
    replay(
        split_by_arrival(new_messages_df, unix_micros("sent_at"), _NUM_REPLAY_BATCHES),
        topic.publish,
        lambda: ingest.start_outside_consumer(
            stream_df, table, checkpoint, TRIGGER_ONCE
        ),
    )
    return frame_sizes(table.read())


def stream_feed_health_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream polls into the topic and return hourly health metrics per feed."""
    work_dir = create_scratch_folder(spark, "health")
    landing_table = Table(work_dir / "polls", schemas.STATION_POLL_SCHEMA)
    topic = FolderTopic(work_dir / "topic")
    table = health.FeedHealth(work_dir / "health")
    polls_df = read_table(spark, data_dir, "station_polls")
    replay(
        split_by_arrival(polls_df, unix_micros("polled_at"), _NUM_REPLAY_BATCHES),
        landing_table.append,
        lambda: ingest.start_producer(
            [landing_table.stream()], topic, work_dir / "producer", TRIGGER_ONCE
        ),
        lambda: health.start_feed_health(
            [landing_table.stream()], table, work_dir / "monitor", TRIGGER_ONCE
        ),
    )
    return table.read()


def stream_dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic's on-time readings using six hours of state."""
    work_dir = create_scratch_folder(spark, "dedup")
    readings_table = ingest.station_table(work_dir / "readings")
    quarantine_table = ingest.set_aside_table(work_dir / "untimely")
    _replay_topic(
        work_dir, data_dir, ingest.start_deduplication, readings_table, quarantine_table
    )
    return readings_table.read()


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's dead-letter messages, each with its first matching rejection reason."""
    work_dir = create_scratch_folder(spark, "dead-letters")
    valid_table = ingest.station_table(work_dir / "usable")
    dead_letter_table = ingest.set_aside_table(work_dir / "dead")
    _replay_topic(
        work_dir,
        data_dir,
        ingest.start_dead_letter_split,
        valid_table,
        dead_letter_table,
    )
    return dead_letter_table.read().select(*schemas.MESSAGE_KEY, "sent_at", "reason")


def stream_latest_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each station after consuming the full topic."""
    work_dir = create_scratch_folder(spark, "latest")
    table = stations.latest_table(work_dir / "latest")
    _replay_topic(work_dir, data_dir, stations.start_latest_readings, table)
    return table.read()


def stream_six_hour_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AQI statistics per station over six-hour windows with a one-hour slide."""
    work_dir = create_scratch_folder(spark, "sliding")
    table = stations.sliding_table(work_dir / "windows")
    _replay_topic(work_dir, data_dir, stations.start_sliding_statistics, table)
    return table.read()


def stream_station_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's sessions of continuous reporting, both closed and open."""
    work_dir = create_scratch_folder(spark, "sessions")
    closed_sessions_table = stations.session_table(work_dir / "sessions")
    _replay_topic(work_dir, data_dir, stations.start_sessions, closed_sessions_table)
    return stations.get_all_sessions(closed_sessions_table, work_dir / "checkpoint")


def stream_aqi_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised when a station's AQI became unhealthy, and when each was cleared."""
    work_dir = create_scratch_folder(spark, "alerts")
    table = alerts.AlertTable(work_dir / "alerts")
    _replay_topic(work_dir, data_dir, alerts.start_alerts, table)
    return table.read()


def stream_baseline_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages whose AQI exceeds their station's historical 95th percentile."""
    work_dir = create_scratch_folder(spark, "excess")
    station_log_df = read_table(spark, data_dir, "station_log")
    table = stations.excess_table(work_dir / "flagged")
    _replay_topic(
        work_dir, data_dir, stations.start_baseline_excesses, station_log_df, table
    )
    return table.read()


def stream_hourly_cell_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate station AQI by grid cell and hour for the live map."""
    work_dir = create_scratch_folder(spark, "cells")
    table = grid.cell_table(work_dir / "cells")
    _replay_topic(work_dir, data_dir, grid.start_cell_index, table)
    return table.read()


def stream_station_grid_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a stream-stream join of station messages and grid readings on cell and hour."""
    work_dir = create_scratch_folder(spark, "pairing")
    topic = FolderTopic(work_dir / "topic")
    landing_table = Table(work_dir / "readings", schemas.LAKE_READING_SCHEMA)
    table = grid.pair_table(work_dir / "pairs")

    def write_batches(batch_pair: tuple[DataFrame, DataFrame]) -> None:
        run_concurrently(
            spark,
            lambda: topic.publish(batch_pair[0]),
            lambda: landing_table.append(batch_pair[1]),
        )

    def start_query() -> StreamingQuery:
        streams = topic.stream(), landing_table.stream()
        return grid.start_grid_pairing(
            *streams, table, work_dir / "checkpoint", TRIGGER_ONCE
        )

    replay(
        zip(
            _split_messages_into_batches(spark, data_dir),
            _split_readings_into_batches(spark, data_dir),
        ),
        write_batches,
        start_query,
    )
    return table.read()


def stream_daily_avg_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily means upserted from all loads, including late and revised readings."""
    warehouse = Warehouse(create_scratch_folder(spark, "daily-means"))
    with temporary_folder(spark, "landing") as work_dir:
        lake = Lake(work_dir / "lake")
        replay(
            _split_readings_into_batches(spark, data_dir),
            lake.append,
            lambda: grid.start_daily_means(
                lake, warehouse, work_dir / "checkpoint", TRIGGER_ONCE
            ),
        )
    return warehouse.daily_avg.read().drop("location_id", "run_number")

"""Named batch queries over station polls, the station topic and the station log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from airshed.jobs.stations import backfill_station_log, publish_polls
from airshed.operators import live, messages, polls, sketches, stations
from airshed.operators.messages import LIVE_HOURS
from airshed.plans.defaults import LIVE_NOW
from airshed.sources.scratch import create_scratch_folder
from airshed.sources.tables import Table, read_table
from airshed.sources.topic import FolderTopic, Offsets, filter_offset_range
from airshed.streaming.ingest import station_table


def regional_feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the regional feeds into deduplicated readings, each with its delivery count."""
    return polls.merge_feeds(read_table(spark, data_dir, "station_polls"))


def station_poll_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polls that yielded no stations, with the reason.

    This helps distinguish a failing feed from stations that are not reporting.
    """
    return polls.failed_polls(read_table(spark, data_dir, "station_polls"))


def station_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the polls from all feeds and return the messages as raw text and parsed fields."""
    topic = FolderTopic(create_scratch_folder(spark, "publish") / "topic")
    publish_polls(read_table(spark, data_dir, "station_polls"), topic)
    decoded_df = messages.message_texts(topic.read())
    return decoded_df.withColumn(
        "value", from_json("value_text", messages.VALUE_SCHEMA)
    ).selectExpr(
        "key_text",
        "value_text",
        "CAST(value.uid AS BIGINT) AS uid",
        "value.lat",
        "value.lon",
        "value.aqi",
        "value.time AS time_text",
        "value.station",
    )


def topic_replay(
    spark: SparkSession,
    data_dir: str,
    start: Offsets | None = None,
    end: Offsets | None = None,
) -> DataFrame:
    """Decode the station topic to text, optionally within per-partition offset ranges."""
    messages_df = read_table(spark, data_dir, "station_messages")
    return messages.message_texts(filter_offset_range(messages_df, start, end))


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter keys in each topic partition using bounded memory."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "station_messages"))


def station_log_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the station table by replaying the topic and return the added rows."""
    table = station_table(create_scratch_folder(spark, "backfill") / "stations")
    table.append(read_table(spark, data_dir, "station_log"))
    return backfill_station_log(read_table(spark, data_dir, "station_messages"), table)


def recent_station_readings(
    spark: SparkSession,
    data_dir: str,
    now: datetime = LIVE_NOW,
    hours: float = LIVE_HOURS,
) -> DataFrame:
    """Return distinct station readings from the last ``hours`` hours for the live page's table."""
    return live.recent_readings(read_table(spark, data_dir, "station_log"), now, hours)


def heatmap_first_frame(
    spark: SparkSession, data_dir: str, now: datetime = LIVE_NOW, frame: int = 1
) -> DataFrame:
    """Return the weighted points for one frame of the live page's heatmap.

    Defaults to the earliest minute of the last six hours.
    """
    return live.heatmap_frame(read_table(spark, data_dir, "station_log"), now, frame)


def heatmap_replay_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the numbered one-minute frames for the heatmap replay's time slider."""
    return live.replay_steps(read_table(spark, data_dir, "station_log")).orderBy(
        "frame_number"
    )


def heatmap_replay_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the full station log into numbered one-minute frames of weighted points."""
    return live.replay_frames(read_table(spark, data_dir, "station_log"))


def station_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 station dimension with the validity period of each name and position."""
    return stations.build_attribute_history(read_table(spark, data_dir, "station_log"))


def station_stuck_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stuck sensors that repeatedly reported the same AQI with new timestamps."""
    return stations.find_stuck_runs(read_table(spark, data_dir, "station_log"))


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stations and readings per day and week from stored daily sketches."""
    sketch_table = Table(
        create_scratch_folder(spark, "activity") / "summaries",
        sketches.ACTIVITY_SUMMARY_SCHEMA,
    )
    station_log_df = read_table(spark, data_dir, "station_log")
    sketch_table.overwrite(sketches.build_daily_activity_sketches(station_log_df))
    return sketches.estimate_station_activity(sketch_table.read())

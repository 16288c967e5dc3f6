"""Views for the live page: recent station readings and heat map frames.

The station log retains redelivered messages, so these views drop exact duplicates on read.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_seconds

from airshed.functions.clock import ensure_timezone, epoch_day, floor_minute
from airshed.functions.numbers import parse_decimal
from airshed.operators.messages import LIVE_HOURS
from airshed.operators.sequences import with_row_number
from airshed.schemas import POINT_COLUMNS, STATION_COLUMNS

_PAGE_NAMES = {
    "uid": "station_id",
    "lat": "latitude",
    "lon": "longitude",
    "measured_at": "ts",
}


def filter_trailing_window(
    log: DataFrame, now: datetime, hours: float = LIVE_HOURS
) -> DataFrame:
    """Keep rows measured in the ``hours`` up to ``now``, inclusive of both bounds."""
    now = ensure_timezone(now)
    return log.filter(col("measured_at").between(now - timedelta(hours=hours), now))


def trailing_days(now: datetime, hours: float = LIVE_HOURS) -> list[date]:
    """Return the UTC dates that overlap the trailing window, for partition pruning."""
    end = ensure_timezone(now).astimezone(UTC)
    start_date = (end - timedelta(hours=hours)).date()
    return [
        start_date + timedelta(days)
        for days in range((end.date() - start_date).days + 1)
    ]


def recent_readings(
    log: DataFrame, now: datetime, hours: float = LIVE_HOURS
) -> DataFrame:
    """Return distinct readings in the trailing window. A revised AQI appears as a separate row."""
    recent = filter_trailing_window(log, now, hours).select(*STATION_COLUMNS)
    return recent.distinct().withColumnsRenamed(_PAGE_NAMES)


def _drop_null_timestamps(log: DataFrame) -> DataFrame:
    return log.filter(col("measured_at").isNotNull())


def _distinct_minutes(log: DataFrame) -> DataFrame:
    return (
        _drop_null_timestamps(log)
        .select(floor_minute("measured_at").alias("frame_minute"))
        .distinct()
    )


def _weighted_points(log: DataFrame) -> DataFrame:
    readings = _drop_null_timestamps(log).select(*STATION_COLUMNS).distinct()
    minute = floor_minute("measured_at")
    weight = parse_decimal("aqi")
    return readings.select(
        minute.alias("frame_minute"), "uid", *POINT_COLUMNS, weight.alias("weight")
    )


def replay_steps(log: DataFrame) -> DataFrame:
    """Return the log's distinct minutes, numbered chronologically from 1."""
    day = epoch_day(unix_seconds("frame_minute"))
    return with_row_number(_distinct_minutes(log), "frame_minute", day, "frame_number")


def replay_frames(log: DataFrame) -> DataFrame:
    """Return each distinct reading as a weighted map point with its frame number and minute."""
    frame_points = _weighted_points(log).join(replay_steps(log), "frame_minute")
    return frame_points.select(
        "frame_number", "frame_minute", "uid", *POINT_COLUMNS, "weight"
    )


def heatmap_frame(
    log: DataFrame, now: datetime, frame_number: int = 1, hours: float = LIVE_HOURS
) -> DataFrame:
    """Return the weighted points for one minute of the trailing window. Frame 1 is the earliest."""
    if frame_number < 1:
        raise ValueError(f"Frames are numbered from 1, got {frame_number}")
    recent = filter_trailing_window(log, now, hours)
    minute = (
        _distinct_minutes(recent)
        .orderBy("frame_minute")
        .offset(frame_number - 1)
        .limit(1)
    )
    return (
        _weighted_points(recent)
        .filter(col("frame_minute") == minute.scalar())
        .drop("uid")
    )


def frame_sizes(log: DataFrame) -> DataFrame:
    """Compute the stored row count, distinct map point count and maximum weight per minute."""
    return (
        _drop_null_timestamps(log)
        .groupBy(*STATION_COLUMNS)
        .count()
        .groupBy(floor_minute("measured_at").alias("frame_minute"))
        .agg(
            F.sum("count").alias("stored_rows"),
            count("*").alias("points"),
            F.max(parse_decimal("aqi")).alias("max_weight"),
        )
    )

"""Approximate aggregations using compact, mergeable sketches."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    lit,
    month,
    percentile_approx,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_seconds,
    when,
    xxhash64,
    year,
)

from airshed.functions.clock import utc_date
from airshed.operators.messages import decode_utf8_lossy
from airshed.operators.readings import PLAUSIBLE_PM25_RANGE, get_latest_readings
from airshed.operators.skew import spread
from airshed.schemas import POINT_COLUMNS

ACTIVITY_SUMMARY_SCHEMA = (
    "date DATE, row_count BIGINT, stations BINARY, readings BINARY"
)

# A sketch retains 2**14 hashes: exact up to that many distinct values, 0.8% standard error beyond.
_LOG_SKETCH_SIZE = 14


def estimate_monthly_percentiles(
    readings: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median, 90th and 98th percentiles of plausible PM2.5 per point and month.

    Each estimate is an observed value whose rank is off by at most ``rank_error`` times the group
    size. Readings are shuffled once, by point and month; the number of seconds in a month bounds
    the size of each group.
    """
    percentiles = (50, 90, 98)
    reading_date = utc_date("dt")
    estimates = percentile_approx(
        "pm2_5", [p / 100 for p in percentiles], math.ceil(1 / rank_error)
    )
    month_cols = {"year": year(reading_date), "month": month(reading_date)}
    partitioned = spread(
        readings.withColumns(month_cols), *POINT_COLUMNS, *month_cols, like=readings
    )
    return (
        get_latest_readings(partitioned, within=list(month_cols))
        .filter(col("pm2_5").between(*PLAUSIBLE_PM25_RANGE))
        .groupBy(*POINT_COLUMNS, *month_cols)
        .agg(
            count("*").alias("readings"),
            *(
                estimates[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def build_daily_activity_sketches(log: DataFrame) -> DataFrame:
    """Aggregate the log per UTC date into a row count and theta sketches of stations and readings.

    A theta sketch retains the smallest hashes, so it is unaffected by row order and duplicates.
    """

    def build_sketch(*columns: str) -> Column:
        return theta_sketch_agg(xxhash64(*columns), _LOG_SKETCH_SIZE)

    return (
        log.filter("uid IS NOT NULL AND measured_at IS NOT NULL")
        .groupBy(utc_date(unix_seconds("measured_at")).alias("date"))
        .agg(
            count("*").alias("row_count"),
            build_sketch("uid").alias("stations"),
            build_sketch("uid", "measured_at").alias("readings"),
        )
    )


def estimate_station_activity(
    daily_sketches: DataFrame, window_days: int = 7
) -> DataFrame:
    """Estimate daily distinct stations and readings, and stations over the last ``window_days``."""
    is_same_day = col("later") == 0

    def same_day_value(value: Column) -> Column:
        return F.max(when(is_same_day, value))

    merged_sketch = theta_union_agg("stations", _LOG_SKETCH_SIZE)
    return (
        daily_sketches.withColumn(
            "later", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy(date_add("date", "later").alias("date"))
        .agg(
            same_day_value(col("row_count")).alias("row_count"),
            same_day_value(theta_sketch_estimate("stations")).alias("stations"),
            same_day_value(theta_sketch_estimate("readings")).alias("readings"),
            theta_sketch_estimate(merged_sketch).alias(f"stations_{window_days}d"),
        )
        .filter(col("row_count").isNotNull())
    )


def find_heavy_hitters(
    messages: DataFrame, min_share: float = 0.02, max_error: float = 0.001
) -> DataFrame:
    """Find keys that may account for at least ``min_share`` of a topic partition's messages.

    Each task keeps a fixed-size frequent-items sketch per topic partition, regardless of key
    cardinality. Counts are off by at most ``max_error`` times the partition's message count, so no
    heavy hitter is missed and no key below ``min_share - 2 * max_error`` is reported.
    """
    # The sketch's error is at most 3.5 divided by its number of counters.
    top_k_expr = f"approx_top_k(key_text, {math.ceil(2 / min_share)}, {math.ceil(3.5 / max_error)})"
    return (
        messages.filter(col("msg_key").isNotNull())
        .select("msg_partition", decode_utf8_lossy("msg_key").alias("key_text"))
        .groupBy("msg_partition")
        .agg(expr(top_k_expr).alias("top"), count("*").alias("partition_messages"))
        .selectExpr(
            "msg_partition", "inline(top) AS (key_text, messages)", "partition_messages"
        )
        .filter(col("messages") >= (min_share - max_error) * col("partition_messages"))
    )

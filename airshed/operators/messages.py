"""Encoding and decoding of station topic messages, for both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    nullif,
    struct,
    timestamp_micros,
    to_json,
    try_validate_utf8,
    unix_micros,
    when,
)

from airshed.functions.clock import parse_timestamp
from airshed.functions.columns import with_pushdown_barrier
from airshed.functions.numbers import parse_decimal
from airshed.functions.payloads import is_json_object, parse_object
from airshed.schemas import MESSAGE_KEY

VALUE_SCHEMA = (
    "uid STRING, lat DOUBLE, lon DOUBLE, aqi STRING, time STRING, station STRING"
)

# Message key that consumers receive for a station with no uid.
MISSING_KEY = "None"

# How long a reading counts as live. Matches the live page's display window.
LIVE_HOURS = 6


def encode_messages(items: DataFrame) -> DataFrame:
    """Serialize poll items as JSON messages keyed by uid, preserving null fields."""
    key = coalesce(col("uid").cast("string"), lit(MISSING_KEY))
    reading = struct(
        "uid", "lat", "lon", "aqi", col("time_text").alias("time"), "station"
    )
    return items.select(
        col("polled_at").alias("sent_at"),
        key.cast("binary").alias("msg_key"),
        to_json(reading, {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("msg_value"),
    )


def _decode_utf8_strict(column_name: str) -> Column:
    return try_validate_utf8(col(column_name).cast("string"))


def decode_utf8_lossy(column_name: str) -> Column:
    """Decode a binary column as UTF-8, replacing invalid bytes with U+FFFD."""
    return make_valid_utf8(col(column_name).cast("string"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the six station columns and a ``readable`` flag, true if the value is a JSON object.

    No messages are dropped. Malformed messages have nulls in all six columns.
    """
    value = with_pushdown_barrier(
        parse_object(_decode_utf8_strict("msg_value"), VALUE_SCHEMA)
    )
    return (
        messages.withColumn("value", value)
        .withColumn("measured_at", with_pushdown_barrier(parse_timestamp("value.time")))
        .selectExpr(
            *messages.columns,
            *(f"value.{name}" for name in ("uid", "lat", "lon", "aqi")),
            "measured_at",
            "value.station",
            "value IS NOT NULL AS readable",
        )
    )


def message_texts(messages: DataFrame) -> DataFrame:
    """Return each message's raw key and value as text, for inspection."""
    return messages.select(
        *MESSAGE_KEY,
        nullif(decode_utf8_lossy("msg_key"), lit("")).alias("key_text"),
        decode_utf8_lossy("msg_value").alias("value_text"),
        is_json_object(_decode_utf8_strict("msg_value")).alias("is_json"),
    )


def is_timely() -> Column:
    """Check whether a decoded message was sent within six hours after measurement. Never null."""
    cutoff = timestamp_micros(unix_micros("sent_at") - LIVE_HOURS * 3_600_000_000)
    return coalesce(col("measured_at").between(cutoff, col("sent_at")), lit(False))


def message_rejection_reason() -> Column:
    """Return a decoded message's first validation failure, or null. Late arrival is not a failure."""
    return (
        when(coalesce(length("msg_value"), lit(0)) == 0, "empty")
        .when(~col("readable"), "malformed")
        .when(col("uid").isNull(), "no_uid")
        .when(col("measured_at").isNull(), "bad_time")
        .when(col("measured_at") > col("sent_at"), "future_time")
        .when(col("lat").isNull() | col("lon").isNull(), "no_position")
        .when(parse_decimal("aqi").isNull(), "bad_aqi")
    )

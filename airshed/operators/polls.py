"""Parsing of landed station provider polls. Row-level transforms support batch and streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    lit,
    sort_array,
    when,
)

from airshed.functions.columns import with_pushdown_barrier
from airshed.functions.payloads import parse_listing, parse_object
from airshed.operators.history import HTTP_OK

ITEM_COLUMNS = ("uid", "lat", "lon", "aqi", "time_text", "station")
FAILURE_COLUMNS = ("poll_id", "feed", "polled_at", "status_code", "failure")
# A poll source is a feed and one of its bounding boxes.
SOURCE_COLUMNS = ("feed", "lat1", "lon1", "lat2", "lon2")
# Failure types where the provider responded but listed no stations, or none reporting an AQI.
NO_DATA_FAILURES = ("empty", "all_silent")

# The provider's sentinel AQI value for a station that isn't reporting.
UNREPORTED_AQI = "-"

_ITEM_SCHEMA = """
    uid STRING, lat DOUBLE, lon DOUBLE, aqi STRING, station STRUCT<name: STRING, time: STRING>
"""


def _parse_polls(polls: DataFrame) -> DataFrame:
    """Add the parsed response body as ``payload``, which is null unless the HTTP status is OK."""
    listing = parse_listing(col("body"), "data", _ITEM_SCHEMA, "status")
    payload = when(col("status_code") == HTTP_OK, listing)
    return polls.withColumn("payload", with_pushdown_barrier(payload))


def classify_polls(polls: DataFrame) -> DataFrame:
    """Replace each poll's body with a ``messages`` count and, if it is zero, a ``failure`` type."""
    is_ok = col("payload.status") == "ok"
    reporting_count = array_size(
        F.filter("payload.data", lambda item: item.aqi != UNREPORTED_AQI)
    )
    failure = (
        when(col("messages") > 0, None)
        .when(is_ok & (array_size("payload.data") > 0), "all_silent")
        .when(is_ok, "empty")
        .when(col("status_code").isNull(), "timeout")
        .when(col("status_code") != HTTP_OK, "http_error")
        .when(
            parse_object(col("body"), "status STRING").status != "ok", "provider_error"
        )
        .otherwise("unreadable_body")
    )
    with_counts = _parse_polls(polls).withColumn(
        "messages", coalesce(when(is_ok, reporting_count), lit(0))
    )
    return with_counts.withColumn("failure", failure).drop("body", "payload")


def failed_polls(polls: DataFrame) -> DataFrame:
    """Return polls with no reporting stations, along with their ``failure`` type."""
    return classify_polls(polls).filter("messages = 0").select(*FAILURE_COLUMNS)


def reported_items(polls: DataFrame) -> DataFrame:
    """Explode successful polls to one row per reporting station, with the poll's source and time."""
    poll_columns = (*SOURCE_COLUMNS, "polled_at")
    return (
        _parse_polls(polls)
        .filter(col("payload.status") == "ok")
        .select(*poll_columns, inline("payload.data"))
        .filter(col("aqi") != UNREPORTED_AQI)
        .selectExpr(
            *poll_columns,
            "try_cast(uid AS BIGINT) AS uid",
            "lat",
            "lon",
            "aqi",
            "station.time AS time_text",
            "station.name AS station",
        )
    )


def inside_polled_box() -> Column:
    """Check whether an item is within its poll's bounding box, boundaries included."""
    in_lat_range = col("lat").between(col("lat1"), col("lat2"))
    return in_lat_range & col("lon").between(col("lon1"), col("lon2"))


def merge_feeds(polls: DataFrame) -> DataFrame:
    """Deduplicate readings within the polled bounding boxes, adding delivery counts and feeds."""
    return (
        reported_items(polls)
        .filter(inside_polled_box())
        .groupBy(*ITEM_COLUMNS)
        .agg(
            count("*").alias("deliveries"),
            array_join(sort_array(collect_set("feed")), ",").alias("feeds"),
        )
    )

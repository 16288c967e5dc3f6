"""Parse and classify the grid provider's landed API responses, and plan the next requests."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    ceil,
    coalesce,
    col,
    concat,
    floor,
    inline,
    lag,
    lead,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from airshed.functions.clock import DAY, HOUR, epoch_hour, epoch_seconds
from airshed.functions.columns import with_pushdown_barrier
from airshed.functions.geo import DEFAULT_GRID, Grid
from airshed.functions.numbers import to_exact_long
from airshed.functions.payloads import parse_listing
from airshed.schemas import POINT_COLUMNS, POLLUTANTS, fields_ddl, json_name

# Fetch windows start from 2023-01-01 00:00 UTC and end at 23:00 UTC. Wait a minute when throttled.
FIRST_WINDOW_START = 1672531200
SWEEP_END_HOUR = 23
DEFAULT_WAIT_SECONDS = 60

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429

# JSON has a single number type, so the timestamp and AQI level may arrive as floats, such as 3.0.
_ENTRY_SCHEMA = f"""
    dt DOUBLE,
    main STRUCT<aqi: DOUBLE>,
    components STRUCT<{fields_ddl(map(json_name, POLLUTANTS), "DOUBLE")}>
"""


def _parse_payload() -> Column:
    """Parse the body of an HTTP 200 response. Return null for any other status."""
    return when(
        col("status_code") == HTTP_OK, parse_listing(col("body"), "list", _ENTRY_SCHEMA)
    )


def extract_readings(responses: DataFrame) -> DataFrame:
    """Return one unrounded reading per list entry, with its ``response_id`` and list ``position``.

    Uses the requested coordinates, because the provider returns coordinates from its own grid.
    """
    entries = posexplode(_parse_payload()["list"]).alias("position", "entry")
    return responses.select("response_id", *POINT_COLUMNS, entries).select(
        to_exact_long("entry.dt").alias("dt"),
        *POINT_COLUMNS,
        *(
            col(f"entry.components.{json_name(name)}").alias(name)
            for name in POLLUTANTS
        ),
        to_exact_long("entry.main.aqi").alias("aqi_level"),
        "response_id",
        "position",
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Label each response ``ok``, ``empty``, ``retry`` (with the seconds to wait) or ``failed``."""
    is_throttled = col("status_code") == HTTP_TOO_MANY_REQUESTS
    entry_count = coalesce(array_size("payload.list"), lit(0))
    outcome = (
        when(is_throttled, "retry")
        .when(col("payload").isNull(), "failed")
        .when(entry_count > 0, "ok")
        .otherwise("empty")
    )
    wait_seconds = when(
        is_throttled, coalesce("retry_after", lit(DEFAULT_WAIT_SECONDS))
    )
    return responses.withColumn(
        "payload", with_pushdown_barrier(_parse_payload())
    ).select(
        "response_id",
        *POINT_COLUMNS,
        outcome.alias("outcome"),
        wait_seconds.alias("wait_seconds"),
        entry_count.alias("entries"),
    )


def grid_points(spark: SparkSession, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Return one (lat, lon) row for each point in ``grid``."""
    width, index = len(grid.longitudes), col("id")
    return spark.range(len(grid.latitudes) * width).select(
        F.round(floor(index / width) * float(grid.step) + grid.south, 9).alias("lat"),
        F.round(index % width * float(grid.step) + grid.west, 9).alias("lon"),
    )


def sweep_end(now: datetime) -> int:
    """Return the latest 23:00 UTC at or before ``now``, in epoch seconds."""
    seconds = epoch_seconds(now)
    return seconds - (seconds - SWEEP_END_HOUR * HOUR) % DAY


def plan_requests(
    responses: DataFrame,
    now: datetime,
    grid: Grid = DEFAULT_GRID,
    cursor: int | None = None,
) -> DataFrame:
    """Return the next request window for each point in ``grid`` and each previously requested point.

    All windows start at the fetch ``cursor``, which defaults to the latest window end in ``responses``.
    ``answered_until`` is the latest window end among the point's successful responses.
    """
    successful_end = when(col("status_code") == HTTP_OK, col("window_end"))
    requested_df = responses.select(
        *POINT_COLUMNS, lit(False).alias("in_home_grid"), successful_end.alias("until")
    )
    grid_df = grid_points(responses.sparkSession, grid).withColumn(
        "in_home_grid", lit(True)
    )
    window_start = (
        responses.agg(F.max("window_end")).scalar() if cursor is None else lit(cursor)
    )
    return (
        requested_df.unionByName(grid_df, allowMissingColumns=True)
        .groupBy(*POINT_COLUMNS)
        .agg(
            F.max("in_home_grid").alias("in_home_grid"),
            F.max("until").alias("answered_until"),
        )
        .select(
            *POINT_COLUMNS,
            "in_home_grid",
            coalesce(window_start, lit(FIRST_WINDOW_START))
            .cast("bigint")
            .alias("window_start"),
            lit(sweep_end(now)).cast("bigint").alias("window_end"),
            "answered_until",
        )
    )


def find_undelivered_windows(responses: DataFrame) -> DataFrame:
    """Return each point's contiguous ranges of hours that were requested but never delivered.

    Uses a sweep line over the boundaries of the requested and delivered periods, so a window costs
    the same whether it spans a day or years, and each point has at most one row per hour.
    """
    hour_window = Window.partitionBy(*POINT_COLUMNS).orderBy("hour")
    is_missing = (F.sum("requested").over(hour_window) > 0) & (
        F.sum("delivered").over(hour_window) == 0
    )
    return (
        _period_boundary_deltas(responses)
        .groupBy(*POINT_COLUMNS, "hour")
        .agg(
            F.sum("requested").alias("requested"), F.sum("delivered").alias("delivered")
        )
        .withColumn("missing", is_missing)
        .withColumn(
            "turns", col("missing") != lag("missing", default=False).over(hour_window)
        )
        .filter("turns")
        .withColumn("stop", lead("hour").over(hour_window))
        .filter("missing")
        .select(
            *POINT_COLUMNS,
            (col("hour") * HOUR).alias("refetch_start"),
            ((col("stop") - 1) * HOUR).alias("refetch_end"),
            (col("stop") - col("hour")).alias("hours"),
        )
    )


def _period_boundary_deltas(responses: DataFrame) -> DataFrame:
    """Emit +1 at the first hour of each requested or delivered period, and -1 after its last hour."""

    def build_deltas(
        hours: Column, requested_delta: int, delivered_delta: int
    ) -> Column:
        delta_cols = (
            lit(requested_delta).alias("requested"),
            lit(delivered_delta).alias("delivered"),
        )
        events = transform(hours, lambda hour: struct(hour.alias("hour"), *delta_cols))
        return coalesce(events, array())

    hour_aligned_times = F.filter(
        _parse_payload()["list"]["dt"], lambda dt: dt % HOUR == 0
    )
    periods_df = responses.select(
        *POINT_COLUMNS,
        ceil(col("window_start") / HOUR).alias("first"),
        (epoch_hour("window_end") + 1).alias("stop"),
        with_pushdown_barrier(transform(hour_aligned_times, epoch_hour)).alias("hours"),
    )
    has_hours = col("first") < col("stop")
    next_hours = transform("hours", lambda hour: hour + 1)
    deltas = concat(
        build_deltas(when(has_hours, array("first")), 1, 0),
        build_deltas(when(has_hours, array("stop")), -1, 0),
        build_deltas(array_except("hours", next_hours), 0, 1),
        build_deltas(array_except(next_hours, "hours"), 0, -1),
    )
    return periods_df.select(*POINT_COLUMNS, inline(deltas))

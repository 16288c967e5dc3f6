"""Station positions, attribute history, faults and baselines derived from station readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_micros, unix_seconds

from airshed.functions.clock import HOUR, epoch_day
from airshed.functions.columns import with_pushdown_barrier
from airshed.functions.numbers import parse_decimal
from airshed.operators.sequences import with_row_number, collapse_station_runs
from airshed.schemas import POINT_COLUMNS
from airshed.sources.scratch import materialize


def parse_numeric_aqi(df: DataFrame) -> DataFrame:
    """Parse ``aqi`` from a decimal string to a number, dropping rows that fail to parse."""
    parsed = df.withColumn("aqi", with_pushdown_barrier(parse_decimal("aqi")))
    return parsed.filter(col("aqi").isNotNull())


def get_numeric_readings(log: DataFrame) -> DataFrame:
    """Return log rows with a station ID, timestamp and numeric AQI, keeping duplicates."""
    return parse_numeric_aqi(log.filter("uid IS NOT NULL AND measured_at IS NOT NULL"))


def get_geolocated_readings(log: DataFrame) -> DataFrame:
    """Return :func:`get_numeric_readings` rows that have coordinates, omitting the station name."""
    geolocated = log.filter("lat IS NOT NULL AND lon IS NOT NULL")
    return get_numeric_readings(geolocated).select(
        "uid", "measured_at", *POINT_COLUMNS, "aqi"
    )


def deduplicate_by_max_aqi(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by station and timestamp, keeping the highest AQI."""
    return readings.groupBy("uid", "measured_at").agg(F.max("aqi").alias("aqi"))


def get_latest_station_positions(log: DataFrame) -> DataFrame:
    """Return each station's last known position."""
    return (
        log.dropna(subset=["uid", "measured_at", *POINT_COLUMNS])
        .groupBy("uid", *POINT_COLUMNS)
        .agg(F.max("measured_at").alias("seen_at"))
        .groupBy("uid")
        .agg(F.max(struct("seen_at", *POINT_COLUMNS)).alias("last"))
        .select("uid", "last.lat", "last.lon")
    )


def build_attribute_history(log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 station dimension with a new version for each name or position change."""
    tracked_cols = (*POINT_COLUMNS, "station")
    observations = (
        log.dropna(subset=["uid", "measured_at", *tracked_cols])
        .groupBy("uid", "measured_at")
        .agg(F.max(struct(*tracked_cols)).alias("seen"))
        .select("uid", "measured_at", "seen.*")
    )
    runs = materialize(collapse_station_runs(observations, same=tracked_cols))
    start_day = epoch_day(unix_seconds("first_at"))
    return with_row_number(
        runs, "first_at", start_day, "version", by=["uid"]
    ).selectExpr(
        "uid",
        "CAST(version AS INT) AS version",
        *tracked_cols,
        "first_at AS valid_from",
        "next_at AS valid_to",
        "readings",
    )


def find_stuck_runs(
    log: DataFrame, min_readings: int = 6, min_hours: int = 6
) -> DataFrame:
    """Find long runs in which a station reported the same AQI at successive timestamps."""
    duration_micros = unix_micros("last_at") - unix_micros("first_at")
    is_stuck = (col("readings") >= min_readings) & (
        duration_micros >= min_hours * HOUR * 1_000_000
    )
    runs = collapse_station_runs(
        deduplicate_by_max_aqi(get_numeric_readings(log)), same=["aqi"], wanted=is_stuck
    )
    return runs.select("uid", "first_at", "last_at", "readings", "aqi")


def compute_aqi_baselines(
    log: DataFrame, percentile: int = 95, min_readings: int = 24
) -> DataFrame:
    """Compute each station's exact AQI ``percentile`` using the nearest-rank method.

    Readings are pre-aggregated into a histogram, so a station's window has one row per AQI value.
    """
    station_window = Window.partitionBy("uid")
    rank_cols = {
        "rank": F.sum("count").over(station_window.orderBy("aqi")),
        "total": F.sum("count").over(station_window),
    }
    return (
        get_numeric_readings(log)
        .select("uid", "measured_at", "aqi")
        .distinct()
        .groupBy("uid", "aqi")
        .count()
        .withColumns(rank_cols)
        .filter(col("total") >= min_readings)
        .filter(col("rank") * 100 >= col("total") * percentile)
        .groupBy("uid")
        .agg(F.min("aqi").alias("baseline_aqi"))
    )

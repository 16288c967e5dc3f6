"""Daily fixes and grid exposure for externally sourced storm tracks."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    explode,
    lit,
    pmod,
    spark_partition_id,
    unix_micros,
    unix_seconds,
    when,
)

from airshed.functions.clock import DAY, HOUR, epoch_hour, utc_date
from airshed.functions.geo import KM_PER_DEGREE, distance_km
from airshed.operators.proximity import (
    CELL_COLUMNS,
    with_cell,
    explode_cells_within_radius,
)
from airshed.operators.readings import get_hourly_pm25
from airshed.operators.sequences import with_row_number
from airshed.operators.skew import spread
from airshed.schemas import POINT_COLUMNS

# Daily maps cover 00:00 up to this UTC hour; later fixes are excluded.
LAST_FRAME_HOUR = 23


def get_storm_fixes_by_day(tracks: DataFrame, day: date | None = None) -> DataFrame:
    """Return the fixes for each day's maps, or only for ``day``, numbered by time step."""
    if day is not None:
        start = datetime.combine(day, time(), UTC)
        end = start + timedelta(days=1)
        tracks = tracks.filter(
            (col("observed_at") >= start) & (col("observed_at") < end)
        )
    epoch_seconds = unix_seconds("observed_at")
    micros_of_day = pmod(unix_micros("observed_at"), lit(DAY * 1_000_000))
    fixes = tracks.filter(micros_of_day <= LAST_FRAME_HOUR * HOUR * 1_000_000)
    timestamps = (
        fixes.select("observed_at")
        .distinct()
        .withColumn("date", utc_date(epoch_seconds))
    )
    time_steps = with_row_number(
        timestamps, "observed_at", epoch_hour(epoch_seconds), "time_step", by=["date"]
    )
    # Break ties by partition ID so the sort can split a heavily skewed timestamp across tasks.
    return (
        fixes.join(time_steps, "observed_at")
        .select("date", col("time_step").cast("int"), *tracks.columns)
        .orderBy("observed_at", spark_partition_id())
    )


def compute_storm_exposure(
    tracks: DataFrame, readings: DataFrame, radius_km: float = 50
) -> DataFrame:
    """Compute mean PM2.5 over each storm's point-hours and over the same ones a day earlier.

    Each fix is exploded to its own hour and 24 hours earlier, so the lake is read and joined once.
    """
    cell_size = lit(radius_km / KM_PER_DEGREE)
    fixes = (
        tracks.dropna(subset=["storm_id", "observed_at", *POINT_COLUMNS])
        .select(
            "storm_id",
            epoch_hour(unix_seconds("observed_at")).alias("storm_hour"),
            *POINT_COLUMNS,
        )
        .distinct()
    )
    storm_hour = col("storm_hour")
    candidate_cells = (
        explode_cells_within_radius(fixes, cell_size, lit(radius_km))
        .withColumn("epoch_hour", explode(array(storm_hour, storm_hour - 24)))
        .withColumnsRenamed({"lat": "storm_lat", "lon": "storm_lon"})
    )
    is_storm_hour = col("epoch_hour") == storm_hour
    join_key = ["epoch_hour", *CELL_COLUMNS]
    return (
        spread(
            with_cell(get_hourly_pm25(readings), cell_size), *join_key, like=readings
        )
        # Avoid a broadcast: Spark's size estimate ignores the explode to about 20 rows per fix.
        .join(candidate_cells.hint("merge"), join_key)
        .filter(distance_km("storm_lat", "storm_lon", *POINT_COLUMNS) <= radius_km)
        .groupBy("storm_id", "storm_hour", *POINT_COLUMNS)
        .agg(
            F.max(when(is_storm_hour, col("pm2_5"))).alias("during"),
            F.max(when(~is_storm_hour, col("pm2_5"))).alias("day_before"),
        )
        .dropna(subset=["during", "day_before"])
        .groupBy("storm_id")
        .agg(
            count("*").alias("point_hours"),
            count_distinct(*POINT_COLUMNS).alias("points"),
            avg("during").alias("mean_during"),
            avg("day_before").alias("mean_day_before"),
        )
    )

"""Base views of the lake used by downstream operators: latest readings and hourly values."""

import operator
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    greatest,
    make_date,
    max_by,
    unix_date,
    when,
    xxhash64,
)

from airshed.functions.aqi import pm25_aqi, pm25_aqi_decimal, sub_index
from airshed.functions.clock import (
    DAY,
    HOUR,
    Day,
    day_number,
    epoch_day,
    epoch_hour,
    epoch_seconds,
    hour_start,
    utc_date,
    utc_hour,
)
from airshed.functions.columns import ColumnOrName
from airshed.functions.geo import Point, snap_to_grid
from airshed.functions.numbers import to_fixed_point
from airshed.operators.skew import fits_one_task, spread
from airshed.schemas import FACT_POLLUTANTS, POINT_COLUMNS, READING_KEY

# PM2.5 outside this range, in micrograms per cubic metre, is treated as a provider error.
PLAUSIBLE_PM25_RANGE = (0, 1000)

# Partition key for windows over the output of :func:`repartition_by_series_key`.
SERIES_KEY = ("point_hash", *POINT_COLUMNS)

# Month filters are pushed down as time ranges for these years. Other years are scanned and filtered.
_EXPECTED_YEARS = range(2020, 2040)
_DATE_PARTITION_COLUMNS = ("year", "month", "day")


def _has_date_partitions(readings: DataFrame) -> bool:
    return set(_DATE_PARTITION_COLUMNS) <= set(readings.columns)


def filter_date_range(
    readings: DataFrame, start: Day | None = None, end: Day | None = None
) -> DataFrame:
    """Filter readings to the UTC days from ``start`` (inclusive) to ``end`` (exclusive).

    Uses predicate pushdown, plus partition pruning if the lake is partitioned by date.
    """
    for day, compare in ((start, operator.ge), (end, operator.lt)):
        if day is not None:
            readings = readings.filter(compare(col("dt"), day_number(day) * DAY))
            if _has_date_partitions(readings):
                readings = readings.filter(
                    compare(_partition_epoch_day(), day_number(day))
                )
    return readings


def filter_days(readings: DataFrame, days: Sequence[Day]) -> DataFrame:
    """Filter readings to the given UTC days, pruning date partitions if present."""
    if not (epoch_days := sorted(map(day_number, days))):
        return readings.limit(0)
    day = _partition_epoch_day() if _has_date_partitions(readings) else epoch_day("dt")
    return filter_date_range(readings, epoch_days[0], epoch_days[-1] + 1).filter(
        day.isin(epoch_days)
    )


def filter_month(readings: DataFrame, month: int) -> DataFrame:
    """Filter readings to one calendar month across all years, avoiding a full scan."""
    if _has_date_partitions(readings):
        return readings.filter(col("month") == month)
    month_starts = [epoch_seconds(date(year, month, 1)) for year in _EXPECTED_YEARS]
    range_predicate = " OR ".join(
        f"dt >= {start} AND dt < {start + 31 * DAY}" for start in month_starts
    )
    prefiltered = readings.filter(
        f"dt < {month_starts[0]} OR {range_predicate} OR dt >= {month_starts[-1]}"
    )
    return prefiltered.filter(F.month(utc_date("dt")) == month)


def _partition_epoch_day() -> Column:
    return unix_date(make_date(*_DATE_PARTITION_COLUMNS))


def collect_distinct_days(df: DataFrame, seconds: ColumnOrName = "dt") -> list[int]:
    """Collect the sorted distinct UTC epoch days of ``df``. One value per day keeps this small."""
    days = df.select(unix_date(utc_date(seconds))).distinct()
    return sorted(day for (day,) in days.collect() if day is not None)


def filter_point(df: DataFrame, point: Point | None) -> DataFrame:
    """Keep rows at exactly ``point``, or all rows if it is None."""
    if point is None:
        return df
    return df.filter((col("lat") == point.lat) & (col("lon") == point.lon))


def get_latest_readings(readings: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate by time and point, keeping the row with the highest ``load_id``, nulls included.

    Most readings have one version, so map-side aggregation holds its whole input in memory. Inputs
    too large for one task are therefore repartitioned first. Duplicates use no extra memory, and
    unused columns are pruned. No shuffle is needed if the input is already partitioned by ``within``,
    with or without the point. The ``within`` columns must be functionally dependent on time and point.
    """
    if not within and not fits_one_task(readings):
        readings = spread(readings, *READING_KEY)
    value_columns = [
        name for name in readings.columns if name not in (*READING_KEY, *within)
    ]
    return readings.groupBy(*READING_KEY, *within).agg(
        *(expr(f"max_by({name}, load_id) AS {name}") for name in value_columns)
    )


def get_latest_readings_with_aqi(
    readings: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return the latest readings with their PM2.5 AQI as ``aqi``."""
    return get_latest_readings(readings, within).withColumn("aqi", pm25_aqi())


def get_hourly_readings(readings: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest reading per point and ``epoch_hour``.

    Repartitioning by point and hour avoids skew: a point sampled every second is distributed across
    all tasks and downsampled to the same size as any other. Windows over a point's hourly series
    therefore contain at most 8,784 rows per year.
    """
    # Pack time and load_id into one numeric sort key. A struct would prevent hash aggregation.
    sort_key = expr(f"CAST(pmod(dt, {HOUR}) AS DECIMAL(4)) * {2**64} + load_id")
    group_key = (*POINT_COLUMNS, "epoch_hour")
    return (
        spread(
            readings.withColumn("epoch_hour", epoch_hour("dt")),
            *group_key,
            like=readings,
        )
        .withColumn("order", sort_key)
        .groupBy(*group_key)
        .agg(*(max_by(name, "order").alias(name) for name in columns))
    )


def get_hourly_pm25(readings: DataFrame) -> DataFrame:
    """Return hourly PM2.5 per point, dropping hours whose latest value is null or implausible."""
    return get_hourly_readings(readings, "pm2_5").filter(
        col("pm2_5").between(*PLAUSIBLE_PM25_RANGE)
    )


def repartition_by_series_key(hourly: DataFrame, readings: DataFrame) -> DataFrame:
    """Repartition the ``hourly`` values derived from ``readings`` for windows over ``SERIES_KEY``.

    The key starts with a hash because Spark would reshuffle for a window partitioned only by doubles.
    """
    return spread(
        hourly.withColumn("point_hash", xxhash64(*POINT_COLUMNS)),
        "point_hash",
        like=readings,
    )


def to_decimal_readings(
    readings: DataFrame, day: date | None = None, preview: int | None = None
) -> DataFrame:
    """Convert all stored rows to fixed point, snapped to the grid. AQI is null if no band matches.

    ``day`` filters to one UTC day, and ``preview`` limits the result to that many earliest rows.
    """
    df = (readings if day is None else filter_days(readings, [day])).select(
        "dt",
        *(to_fixed_point(snap_to_grid(name)).alias(name) for name in POINT_COLUMNS),
        *(to_fixed_point(name).alias(name) for name in ("pm2_5", "co")),
        utc_date("dt").alias("date"),
    )
    df = df.withColumns({"aqi": pm25_aqi_decimal(), "hour": utc_hour("dt")})
    return df if preview is None else df.orderBy(df.columns).limit(preview)


def compute_multi_pollutant_aqi(readings: DataFrame) -> DataFrame:
    """Compute six pollutant sub-indices, their maximum and the dominant pollutant per point and hour.

    As in the warehouse, AQI bands apply to the hourly reading, and implausible PM2.5 is invalid.
    Ozone varies through the day, so it uses the higher of its one-hour and eight-hour sub-indices,
    the latter based on a rolling mean of non-null hours. ``pollutants`` counts the pollutants with
    a valid value; if there are none, the AQI and dominant pollutant are null. Ties are broken in
    the order PM2.5, PM10, O3, SO2, NO2, CO.
    """
    ozone = when(col("o3") >= 0, col("o3"))
    eight_hour_window = (
        Window.partitionBy(*SERIES_KEY).orderBy("epoch_hour").rangeBetween(-7, 0)
    )
    concentrations = {
        "pm2_5": when(col("pm2_5").between(*PLAUSIBLE_PM25_RANGE), col("pm2_5")),
        "o3_8h": when(ozone.isNotNull(), avg(ozone).over(eight_hour_window)),
    }
    sub_index_columns = {f"aqi_{name}": name for name in FACT_POLLUTANTS}
    dominant = coalesce(
        *(
            when(col(column) == col("aqi"), name)
            for column, name in sub_index_columns.items()
        )
    )
    return (
        repartition_by_series_key(
            get_hourly_readings(readings, *FACT_POLLUTANTS), readings
        )
        .withColumns(concentrations)
        .withColumns(
            {
                column: sub_index(name, "o3_8h")
                for column, name in sub_index_columns.items()
            }
        )
        .withColumn("aqi", greatest(*sub_index_columns))
        .select(
            *POINT_COLUMNS,
            hour_start("epoch_hour").alias("hour_start"),
            *sub_index_columns,
            sum(
                col(column).isNotNull().cast("int") for column in sub_index_columns
            ).alias("pollutants"),
            "aqi",
            dominant.alias("dominant_pollutant"),
        )
    )

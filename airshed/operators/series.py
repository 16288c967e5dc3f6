"""Time series analyses per grid point.

All except :func:`compute_rolling_aqi` operate on hourly values, which limits each point to one row
per hour.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    get,
    lag,
    lead,
    least,
    lit,
    max_by,
    pmod,
    rint,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
    year,
)

from airshed.functions.aqi import MODERATE, UNHEALTHY
from airshed.functions.clock import (
    DAY,
    HOUR,
    epoch_day,
    epoch_hour,
    hour_of_day,
    hour_start,
    utc_date,
)
from airshed.operators.readings import (
    filter_date_range,
    get_hourly_pm25,
    get_hourly_readings,
    get_latest_readings_with_aqi,
)
from airshed.operators.sequences import with_row_number
from airshed.schemas import POINT_COLUMNS


def find_coverage_gaps(readings: DataFrame) -> DataFrame:
    """Find each point's runs of missing hours and count how many have data at other points.

    Hours with any data are numbered once, so ``swept_hours`` is a difference of two row numbers.
    """
    point_hours = readings.select(*POINT_COLUMNS, epoch_hour("dt").alias("hour"))
    hours = point_hours.select("hour").distinct()
    numbered_hours = with_row_number(hours, "hour", floor(col("hour") / 1000), "sweep")
    point_window = Window.partitionBy(*POINT_COLUMNS).orderBy("hour")

    def gap_size(col_name: str) -> Column:
        return col(col_name) - lag(col_name).over(point_window) - 1

    return (
        point_hours.distinct()
        .join(numbered_hours, "hour")
        .withColumns(
            {"missing_hours": gap_size("hour"), "swept_hours": gap_size("sweep")}
        )
        .filter(col("missing_hours") > 0)
        .select(
            *POINT_COLUMNS,
            hour_start(col("hour") - col("missing_hours")).alias("gap_start"),
            hour_start(col("hour") - 1).alias("gap_end"),
            "missing_hours",
            "swept_hours",
        )
    )


def fill_short_gaps(readings: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Linearly interpolate hourly PM2.5 gaps of up to ``max_gap_hours`` and flag filled rows."""
    point_window = Window.partitionBy(*POINT_COLUMNS).orderBy("epoch_hour")
    span = col("span")
    step = col("step")
    pm2_5 = col("pm2_5")
    last_step = when(span <= max_gap_hours + 1, span - 1).otherwise(0)
    interpolated = when(step == 0, pm2_5).otherwise(
        pm2_5 + (col("next") - pm2_5) * step / span
    )
    return (
        get_hourly_pm25(readings)
        .withColumn("span", lead("epoch_hour").over(point_window) - col("epoch_hour"))
        .withColumn("next", lead(pm2_5).over(point_window))
        .withColumn("step", explode(sequence(lit(0), last_step)))
        .select(
            *POINT_COLUMNS,
            hour_start(col("epoch_hour") + step).alias("hour_start"),
            interpolated.alias("pm2_5"),
            (step > 0).alias("filled"),
        )
    )


def compute_rolling_aqi(readings: DataFrame) -> DataFrame:
    """Compute each point's rolling 24-hour AQI count, mean and max at every deduplicated reading.

    A sliding frame would re-aggregate the whole window for each row, which is quadratic for a
    densely sampled point. Instead, the window is split at midnight into the current day so far and
    the rest of the previous day. Both are running aggregates, and each window partition holds at
    most two days of one point's readings.
    """
    point_day_window = Window.partitionBy("day", *POINT_COLUMNS).rowsBetween(
        Window.unboundedPreceding, 0
    )
    forward_window = point_day_window.orderBy("second", "own")
    backward_window = point_day_window.orderBy(desc("second"), desc("own"))
    same_day_aqi = when(col("own"), col("aqi"))
    prev_day_aqi = when(~col("own"), col("aqi"))
    running_aggs = {
        f"{prefix}_{agg_func.__name__}": agg_func(values).over(window)
        for prefix, values, window in (
            ("today", same_day_aqi, forward_window),
            ("before", prev_day_aqi, backward_window),
        )
        for agg_func in (count, F.sum, F.max)
    }
    return (
        get_latest_readings_with_aqi(readings)
        .select(
            *POINT_COLUMNS,
            "dt",
            "aqi",
            explode(array(lit(True), lit(False))).alias("own"),
        )
        .withColumn("day", epoch_day("dt") + when(col("own"), 0).otherwise(1))
        .withColumn("second", pmod("dt", lit(DAY)))
        .withColumns(running_aggs)
        .filter("own")
        .withColumn("readings", col("today_count") + col("before_count"))
        .selectExpr(
            *POINT_COLUMNS,
            "dt",
            "readings",
            "try_divide(coalesce(today_sum, 0) + coalesce(before_sum, 0), readings) AS mean_aqi",
            "greatest(today_max, before_max) AS max_aqi",
        )
    )


def compute_daily_peak_ozone(
    readings: DataFrame, window_hours: int = 8, min_values: int = 6
) -> DataFrame:
    """Compute the maximum rolling ozone mean over ``window_hours`` clock hours per point and date.

    A window is assigned to the date of its last hour and requires ``min_values`` values, so it can
    end only a few hours after a value. The series is padded with just those missing hours.
    """
    point_window = Window.partitionBy(*POINT_COLUMNS).orderBy("epoch_hour")
    rolling_window = (
        Window.partitionBy(*POINT_COLUMNS)
        .orderBy("last_hour")
        .rangeBetween(1 - window_hours, 0)
    )
    hour = col("epoch_hour")
    last_padded_hour = least(
        lead(hour).over(point_window) - 1, hour + (window_hours - min_values)
    )
    return (
        get_hourly_readings(readings, "o3")
        .filter(col("o3") >= 0)
        .withColumn("reach", last_padded_hour)
        .withColumn("last_hour", explode(sequence(hour, "reach")))
        .withColumn("o3", when(col("last_hour") == hour, col("o3")))
        .withColumns(
            {
                "values": count("o3").over(rolling_window),
                "mean": avg("o3").over(rolling_window),
            }
        )
        .filter(col("values") >= min_values)
        .groupBy(*POINT_COLUMNS, utc_date(col("last_hour") * HOUR).alias("date"))
        .agg(
            count("*").alias("valid_windows"),
            F.max("mean").alias(f"max_o3_{window_hours}h"),
        )
    )


def find_pollution_episodes(
    readings: DataFrame, threshold: float = UNHEALTHY.low, min_hours: int = 3
) -> DataFrame:
    """Find each point's runs of ``min_hours`` or more hours with PM2.5 >= ``threshold``."""
    hour = col("epoch_hour")
    run_id = hour - row_number().over(Window.partitionBy(*POINT_COLUMNS).orderBy(hour))
    return (
        get_hourly_pm25(readings)
        .filter(col("pm2_5") >= threshold)
        .withColumn("run", run_id)
        .groupBy(*POINT_COLUMNS, "run")
        .agg(
            hour_start(F.min(hour)).alias("first_hour"),
            hour_start(F.max(hour)).alias("last_hour"),
            count("*").alias("hours"),
            avg("pm2_5").alias("mean_pm2_5"),
            F.max("pm2_5").alias("peak_pm2_5"),
            hour_start(max_by(hour, struct("pm2_5", -hour))).alias("peak_hour"),
        )
        .filter(col("hours") >= min_hours)
        .drop("run")
    )


def count_local_day_exceedances(
    readings: DataFrame,
    utc_offset_hours: int = 7,
    limit: float = MODERATE.high,
    min_hours: int = 18,
) -> DataFrame:
    """Count valid days, days above ``limit`` and their longest streak per point and local year.

    Daily means are compared in integer hundredths, so a day exactly at the limit never exceeds it.
    """
    local_date = utc_date((col("epoch_hour") + utc_offset_hours) * HOUR)
    excess_hundredths = rint(col("pm2_5") * 100).cast("bigint") - round(limit * 100)
    streak_window = Window.partitionBy(*POINT_COLUMNS, "year", "exceeds").orderBy(
        "date"
    )
    exceeding_days = when(col("exceeds"), col("days")).otherwise(0)
    return (
        get_hourly_pm25(readings)
        .repartition(*POINT_COLUMNS)
        .groupBy(*POINT_COLUMNS, local_date.alias("date"))
        .agg(count("*").alias("hours"), (F.sum(excess_hundredths) > 0).alias("exceeds"))
        .filter(col("hours") >= min_hours)
        .withColumn("year", year("date"))
        .withColumn("streak", unix_date("date") - row_number().over(streak_window))
        .groupBy(*POINT_COLUMNS, "year", "exceeds", "streak")
        .agg(count("*").alias("days"))
        .groupBy(*POINT_COLUMNS, "year")
        .agg(
            F.sum("days").alias("valid_days"),
            F.sum(exceeding_days).alias("exceeding_days"),
            F.max(exceeding_days).alias("longest_streak"),
        )
    )


def lower_median(values: Column) -> Column:
    """Return the median of a null-free array, using the lower middle value for even lengths."""
    return get(sort_array(values), ((size(values) - 1) / 2).cast("int"))


def compute_anomaly_scores(
    readings: DataFrame, start_date: date, min_values: int = 5
) -> DataFrame:
    """Score hourly PM2.5 from ``start_date`` onward against a baseline per point and hour of day.

    The score is the deviation from the median of earlier values, divided by their median absolute
    deviation (MAD). Each baseline uses at most one value per day.
    """

    def get_hourly_values(start: date | None, end: date | None) -> DataFrame:
        hourly_pm25 = get_hourly_pm25(filter_date_range(readings, start, end))
        return hourly_pm25.withColumn("hour", hour_of_day("epoch_hour"))

    abs_deviations = transform("values", lambda value: F.abs(value - col("baseline")))
    baselines = (
        get_hourly_values(None, start_date)
        .repartition("hour", *POINT_COLUMNS)
        .groupBy("hour", *POINT_COLUMNS)
        .agg(collect_list("pm2_5").alias("values"))
        .filter(size("values") >= min_values)
        .withColumn("baseline", lower_median(col("values")))
        .select(
            "hour",
            *POINT_COLUMNS,
            "baseline",
            lower_median(abs_deviations).alias("spread"),
        )
    )
    return (
        get_hourly_values(start_date, None)
        .join(baselines, ["hour", *POINT_COLUMNS])
        .select(
            *POINT_COLUMNS,
            hour_start("epoch_hour").alias("hour_start"),
            "pm2_5",
            "baseline",
            "spread",
        )
        .withColumn("score", try_divide(col("pm2_5") - col("baseline"), col("spread")))
    )

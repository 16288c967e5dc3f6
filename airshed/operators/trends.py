"""Calendar aggregations of the grid: rollups, rankings, weekly profiles and year-over-year change."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    day,
    desc,
    grouping_id,
    lag,
    lit,
    lpad,
    median,
    month,
    row_number,
    struct,
    try_divide,
    when,
    year,
)

from airshed.functions.aqi import UNHEALTHY
from airshed.functions.clock import HOUR, day_of_week, hour_of_day, utc_date
from airshed.functions.keys import date_from_id
from airshed.operators.readings import get_hourly_pm25
from airshed.schemas import POINT_COLUMNS


def _get_daily_aqi(daily_df: DataFrame) -> DataFrame:
    """Return each point's non-null daily mean AQI, with year, month and day columns."""
    date_col = date_from_id()
    return daily_df.filter(col("daily_avg_aqi").isNotNull()).select(
        *POINT_COLUMNS,
        year(date_col).alias("year"),
        month(date_col).alias("month"),
        day(date_col).alias("day"),
        col("daily_avg_aqi").alias("aqi"),
    )


def compute_calendar_rollup(daily_df: DataFrame) -> DataFrame:
    """Roll up daily mean AQI across the grid by day, month, year and overall, in one table."""
    grain = lit(["day", "month", "year", "all"])[bit_count(grouping_id())]
    date_parts = (lpad("year", 4, "0"), lpad("month", 2, "0"), lpad("day", 2, "0"))
    period = when(col("grain") == "all", "all").otherwise(concat_ws("-", *date_parts))
    return (
        _get_daily_aqi(daily_df)
        .rollup("year", "month", "day")
        .agg(
            grain.alias("grain"),
            count("*").alias("point_days"),
            count_distinct(*POINT_COLUMNS).alias("points"),
            avg("aqi").alias("avg_aqi"),
            F.max("aqi").alias("max_daily_aqi"),
        )
        .select(
            "grain",
            period.alias("period"),
            "point_days",
            "points",
            "avg_aqi",
            "max_daily_aqi",
        )
    )


def compare_year_over_year(daily_df: DataFrame) -> DataFrame:
    """Compare mean AQI per point and month with the same calendar days of the previous year."""
    calendar_day_window = Window.partitionBy(*POINT_COLUMNS, "month", "day").orderBy(
        "year"
    )
    return (
        _get_daily_aqi(daily_df)
        .repartition(*POINT_COLUMNS)
        .withColumn("before", lag(struct("year", "aqi")).over(calendar_day_window))
        .filter(col("before.year") == col("year") - 1)
        .groupBy(*POINT_COLUMNS, "year", "month")
        .agg(
            count("*").alias("paired_days"),
            avg("aqi").alias("avg_aqi"),
            avg("before.aqi").alias("previous_avg_aqi"),
        )
        .withColumn("ratio", try_divide("avg_aqi", "previous_avg_aqi"))
    )


def rank_worst_points(readings_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` points by unhealthy hours, breaking ties by higher peak PM2.5."""
    date_col = utc_date(col("epoch_hour") * HOUR)
    rank_window = Window.partitionBy("year", "month").orderBy(
        desc("unhealthy_hours"), desc("peak_pm2_5"), *POINT_COLUMNS
    )
    return (
        get_hourly_pm25(readings_df)
        .groupBy(
            year(date_col).alias("year"), month(date_col).alias("month"), *POINT_COLUMNS
        )
        .agg(
            count("*").alias("valid_hours"),
            count_if(col("pm2_5") >= UNHEALTHY.low).alias("unhealthy_hours"),
            F.max("pm2_5").alias("peak_pm2_5"),
        )
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select(
            "year",
            "month",
            "position",
            *POINT_COLUMNS,
            "valid_hours",
            "unhealthy_hours",
            "peak_pm2_5",
        )
    )


def compute_weekday_hour_profile(readings_df: DataFrame) -> DataFrame:
    """Compute mean and exact median PM2.5 per point, weekday and hour.

    Each group holds at most one value per week.
    """
    group_keys = ("hour", "day_of_week", *POINT_COLUMNS)
    return (
        get_hourly_pm25(readings_df)
        .withColumn("day_of_week", day_of_week(utc_date(col("epoch_hour") * HOUR)))
        .withColumn("hour", hour_of_day("epoch_hour"))
        .repartition(*group_keys)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("hours"),
            avg("pm2_5").alias("mean_pm2_5"),
            median("pm2_5").alias("median_pm2_5"),
        )
        .select(
            *POINT_COLUMNS, "day_of_week", "hour", "hours", "mean_pm2_5", "median_pm2_5"
        )
    )

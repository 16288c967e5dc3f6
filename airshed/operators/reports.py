"""Queries for the daily, monthly and yearly report pages, for one point or all points.

Inputs are warehouse tables, either stored or derived. Periods are filtered as ``date_id`` ranges to
enable partition pruning on stored tables.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_samp

from airshed.functions.geo import Point
from airshed.functions.keys import date_from_id, date_id_of
from airshed.functions.numbers import round_for_report
from airshed.operators.readings import filter_point
from airshed.operators.star import StarSchema, join_dimensions
from airshed.schemas import POINT_COLUMNS

_HOURLY_COLUMNS = ("hour", "aqi", "so2", "no2", "co")
_MONTHLY_MEASURES = ("aqi", "so2", "no2", "co", "o3")
_YEARLY_MEASURES = ("aqi", "so2", "no2")


def get_hourly_readings_by_key(
    facts: DataFrame, date_id: int, location_id: int
) -> DataFrame:
    """Return the readings for the given date and location keys, ordered by hour."""
    matches_keys = (col("date_id") == date_id) & (col("location_id") == location_id)
    return facts.filter(matches_keys).select(*_HOURLY_COLUMNS).orderBy("hour")


def get_hourly_profile(
    star: StarSchema, day: date, point: Point | None = None
) -> DataFrame:
    """Return one day's readings, looked up by date and coordinates through the dimension tables."""
    facts = star.fact_air_quality.filter(col("date_id") == date_id_of(day))
    joined = join_dimensions(
        facts, star.dim_date, filter_point(star.dim_location, point)
    )
    return joined.select("date", *POINT_COLUMNS, *_HOURLY_COLUMNS).orderBy(
        *POINT_COLUMNS, "hour"
    )


def compute_daily_summary(facts: DataFrame) -> DataFrame:
    """Compute the AQI count, mean, min, max and sample standard deviation per point and date."""
    summary = facts.groupBy(*POINT_COLUMNS, "date_id").agg(
        count("aqi").alias("readings"),
        avg("aqi").alias("mean_aqi"),
        F.min("aqi").alias("min_aqi"),
        F.max("aqi").alias("max_aqi"),
        stddev_samp("aqi").alias("std_aqi"),
    )
    return summary.withColumn("date_id", date_from_id()).withColumnRenamed(
        "date_id", "date"
    )


def build_monthly_report(
    daily: DataFrame, year: int, month: int, point: Point | None = None
) -> DataFrame:
    """Return the daily means of AQI and four gases for one month. Missing days aren't filled."""
    start_date_id = date_id_of(date(year, month, 1))
    mean_columns = [f"daily_avg_{measure}" for measure in _MONTHLY_MEASURES]
    return (
        filter_point(daily, point)
        .filter(col("date_id").between(start_date_id, start_date_id + 30))
        .select(*POINT_COLUMNS, date_from_id().alias("date"), *mean_columns)
        .orderBy(*POINT_COLUMNS, "date")
    )


def compute_monthly_means(daily: DataFrame) -> DataFrame:
    """Average the daily means per point and month, weighting partial and complete days equally."""
    day = date_from_id()
    return daily.groupBy(
        *POINT_COLUMNS, F.year(day).alias("year"), F.month(day).alias("month")
    ).agg(
        count("*").alias("days"),
        F.sum("readings").alias("readings"),
        *(
            avg(f"daily_avg_{measure}").alias(f"avg_{measure}")
            for measure in _YEARLY_MEASURES
        ),
    )


def build_yearly_report(
    daily: DataFrame, year: int, point: Point | None = None
) -> DataFrame:
    """Return the monthly means of AQI, SO2 and NO2 for one year, rounded to two decimal places."""
    in_year = col("date_id").between(
        date_id_of(date(year, 1, 1)), date_id_of(date(year, 12, 31))
    )
    mean_columns = [
        round_for_report(f"avg_{name}").alias(f"avg_{name}")
        for name in _YEARLY_MEASURES
    ]
    monthly = compute_monthly_means(filter_point(daily, point).filter(in_year))
    return monthly.select(*POINT_COLUMNS, "month", *mean_columns).orderBy(
        *POINT_COLUMNS, "month"
    )

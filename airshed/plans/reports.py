"""Named queries for the report pages. Each filters the lake to its date range before any shuffle."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airshed.functions.clock import parse_day
from airshed.functions.geo import Point
from airshed.operators import rasters, readings, reports, storms, trends
from airshed.operators.star import build_fact, daily_means
from airshed.plans.defaults import PAGE_DAY
from airshed.sources.tables import read_table


def _compute_daily_means(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    lake_df = read_table(spark, data_dir, "lake_readings")
    return daily_means(build_fact(readings.filter_date_range(lake_df, start, end)))


def daily_page_hours(
    spark: SparkSession,
    data_dir: str,
    date_id: int = 20250607,
    location_id: int = 688953053,
) -> DataFrame:
    """Look up hourly readings by warehouse date and location keys. Unknown keys return no rows."""
    try:
        days = [parse_day(f"{date_id // 10000}-{date_id // 100 % 100}-{date_id % 100}")]
    except ValueError:
        days = []
    fact_df = build_fact(
        readings.filter_days(read_table(spark, data_dir, "lake_readings"), days)
    )
    return reports.get_hourly_readings_by_key(fact_df, date_id, location_id)


def daily_aqi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AQI statistics per point and day for the daily page."""
    return reports.compute_daily_summary(
        build_fact(read_table(spark, data_dir, "lake_readings"))
    )


def monthly_report(
    spark: SparkSession,
    data_dir: str,
    year: int = 2025,
    month: int = 4,
    point: Point | None = None,
) -> DataFrame:
    """Return the daily means of AQI and four gases for one month."""
    start = date(year, month, 1)
    end = date(year + month // 12, month % 12 + 1, 1)
    return reports.build_monthly_report(
        _compute_daily_means(spark, data_dir, start, end), year, month, point
    )


def yearly_report(
    spark: SparkSession, data_dir: str, year: int = 2025, point: Point | None = None
) -> DataFrame:
    """Return the monthly means of AQI, SO2 and NO2 for one year."""
    daily_df = _compute_daily_means(
        spark, data_dir, date(year, 1, 1), date(year + 1, 1, 1)
    )
    return reports.build_yearly_report(daily_df, year, point)


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up AQI across the grid by day, month, year and overall."""
    return trends.compute_calendar_rollup(_compute_daily_means(spark, data_dir))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each point's monthly AQI with the same calendar days of the previous year."""
    return trends.compare_year_over_year(_compute_daily_means(spark, data_dir))


def worst_points_per_month(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the ``count`` points with the most unhealthy hours in each month."""
    return trends.rank_worst_points(read_table(spark, data_dir, "lake_readings"), count)


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's PM2.5 profile by weekday and hour."""
    return trends.compute_weekday_hour_profile(
        read_table(spark, data_dir, "lake_readings")
    )


def decimal_aqi_readings(
    spark: SparkSession,
    data_dir: str,
    day: date | None = None,
    preview: int | None = None,
) -> DataFrame:
    """Return decimal readings snapped to the grid, with a null AQI where no band matches."""
    return readings.to_decimal_readings(
        read_table(spark, data_dir, "lake_readings"), day, preview
    )


def multi_pollutant_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AQI and the dominant pollutant per point and hour from all six warehouse pollutants."""
    return readings.compute_multi_pollutant_aqi(
        read_table(spark, data_dir, "lake_readings")
    )


def grid_raster_frames(
    spark: SparkSession, data_dir: str, day: date = PAGE_DAY
) -> DataFrame:
    """Convert one day's readings into 24 hourly rasters per pollutant and map tile."""
    return rasters.build_raster_frames(
        read_table(spark, data_dir, "lake_readings"), day
    )


def storms_by_day(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the storm position fixes for each day's rasters, ordered by time."""
    return storms.get_storm_fixes_by_day(
        read_table(spark, data_dir, "storm_tracks"), day
    )

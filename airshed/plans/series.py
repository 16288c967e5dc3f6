"""Named queries for time series analysis per grid point."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import correlations, series, sketches
from airshed.plans.defaults import CURSOR_DAY
from airshed.sources.tables import read_table


def grid_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each point's coverage gaps, distinguishing local outages from grid-wide fetch gaps."""
    return series.find_coverage_gaps(read_table(spark, data_dir, "lake_readings"))


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build regular hourly PM2.5 series, interpolating gaps of up to six hours."""
    return series.fill_short_gaps(read_table(spark, data_dir, "lake_readings"))


def rolling_24h_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its point's trailing 24-hour mean and peak AQI."""
    return series.compute_rolling_aqi(read_table(spark, data_dir, "lake_readings"))


def ozone_8h_daily_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily maximum eight-hour mean ozone for each point."""
    return series.compute_daily_peak_ozone(read_table(spark, data_dir, "lake_readings"))


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find continuous periods of unhealthy air at each point."""
    return series.find_pollution_episodes(read_table(spark, data_dir, "lake_readings"))


def local_day_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count local days above the moderate band per point and year, with the longest streak."""
    return series.count_local_day_exceedances(
        read_table(spark, data_dir, "lake_readings")
    )


def reading_anomaly_scores(
    spark: SparkSession, data_dir: str, first_day: date = CURSOR_DAY
) -> DataFrame:
    """Score new hourly values against a robust baseline for their point and hour of day."""
    return series.compute_anomaly_scores(
        read_table(spark, data_dir, "lake_readings"), first_day
    )


def approx_pm25_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly median and upper percentiles of PM2.5 for each point."""
    return sketches.estimate_monthly_percentiles(
        read_table(spark, data_dir, "lake_readings")
    )


def pollutant_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise pollutant correlations for each point."""
    return correlations.pollutant_correlations(
        read_table(spark, data_dir, "lake_readings")
    )


def pollutant_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pollutants' top three principal components, which may indicate common sources."""
    return correlations.principal_components(
        read_table(spark, data_dir, "lake_readings")
    )

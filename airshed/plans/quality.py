"""Named queries for data quality checks and audits."""

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs.checks import run_checkpoint
from airshed.jobs.warehouse import audit_key_collisions
from airshed.operators import audits, quality
from airshed.operators.quality import LAT_ON_GRID, LEVEL_KNOWN, PM25_PLAUSIBLE
from airshed.operators.records import split_json_arrays, parse_record_values
from airshed.schemas import READING_KEY
from airshed.sources.scratch import create_scratch_folder
from airshed.sources.tables import read_table


def quality_checkpoint_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the staged files with the extract suite and the lake with the load suite."""
    staged_df = parse_record_values(
        split_json_arrays(read_table(spark, data_dir, "staged_files"))
    )
    lake_df = read_table(spark, data_dir, "lake_readings")
    checks = [(staged_df, quality.EXTRACT_SUITE), (lake_df, quality.LOAD_SUITE)]
    return run_checkpoint(checks, create_scratch_folder(spark, "checkpoint"))


def daily_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each day in the lake passes the load validation rules."""
    readings_df = read_table(spark, data_dir, "lake_readings")
    return quality.daily_verdicts(readings_df, [PM25_PLAUSIBLE, LEVEL_KNOWN])


def quality_violation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every lake row that fails validation, with the rules it violates."""
    readings_df = read_table(spark, data_dir, "lake_readings")
    selected_df = readings_df.select("load_id", *READING_KEY, "pm2_5", "aqi_level")
    return quality.violations(selected_df, [LEVEL_KNOWN, LAT_ON_GRID, PM25_PLAUSIBLE])


def distinct_values_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the lake's distinct AQI levels and latitudes against their allowed values."""
    readings_df = read_table(spark, data_dir, "lake_readings")
    return quality.observed_values(readings_df, [LEVEL_KNOWN, LAT_ON_GRID])


def lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads that wrote data but no audit row, and vice versa."""
    readings_df = read_table(spark, data_dir, "lake_readings")
    return audits.reconcile_lineage(
        readings_df, read_table(spark, data_dir, "load_lineage")
    )


def reading_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored readings that were revised by a later load."""
    return audits.find_revisions(read_table(spark, data_dir, "lake_readings"))


def aqi_fallback_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize readings reported as clean only because they fall outside every AQI band."""
    return audits.summarize_aqi_fallbacks(read_table(spark, data_dir, "lake_readings"))


def surrogate_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the warehouse's hashed surrogate keys map to multiple natural keys."""
    readings_df = read_table(spark, data_dir, "lake_readings")
    return audit_key_collisions(readings_df, create_scratch_folder(spark, "collisions"))

"""Named queries for ingesting data from the grid provider into the lake."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from airshed.functions.geo import DEFAULT_GRID, Grid
from airshed.jobs.extract import extract_history
from airshed.jobs.load import compact_into, load_records, merge_responses
from airshed.jobs.nightly import run_nightly
from airshed.operators import audits, history
from airshed.operators.records import (
    split_json_arrays,
    get_rejected_records,
    parse_typed_records,
)
from airshed.plans.defaults import CURSOR_DAY
from airshed.schemas import POINT_COLUMNS, READING_COLUMNS
from airshed.sources.lake import Lake
from airshed.sources.scratch import materialize, create_scratch_folder, temporary_folder
from airshed.sources.staging import Staging
from airshed.sources.state import JobState
from airshed.sources.tables import read_table


def fetch_request_plan(
    spark: SparkSession,
    data_dir: str,
    now: datetime = datetime(2025, 8, 1, 22, 59, tzinfo=UTC),
    grid: Grid = DEFAULT_GRID,
) -> DataFrame:
    """Return the time range to request for each grid point in the next fetch."""
    return history.plan_requests(
        read_table(spark, data_dir, "history_responses"), now, grid
    )


def response_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each provider response as usable, empty, retryable or failed."""
    return history.classify_responses(read_table(spark, data_dir, "history_responses"))


def failed_window_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requested time windows that were never delivered and need to be refetched."""
    return history.find_undelivered_windows(
        read_table(spark, data_dir, "history_responses")
    )


def history_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract job on the provider responses and return the staged readings."""
    work_dir = create_scratch_folder(spark, "extract")
    staging = Staging(work_dir / "staging")
    responses_df = read_table(spark, data_dir, "history_responses")
    extract_history(responses_df, staging, JobState(work_dir / "state"))
    return staging.readings()


def staged_record_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged files and records a load would reject, with the reason and raw text."""
    return get_rejected_records(
        parse_typed_records(
            split_json_arrays(read_table(spark, data_dir, "staged_files"))
        )
    )


def lake_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged JSON files into a new lake and return its contents."""
    work_dir = create_scratch_folder(spark, "load")
    lake = Lake(work_dir / "lake")
    state = JobState(work_dir / "state")
    files_df = read_table(spark, data_dir, "staged_files")
    for load_id, file_keys_df in state.pending_loads(
        "load", files_df.select("file_id", "written_at")
    ):
        pending_files_df = files_df.join(
            file_keys_df, file_keys_df.columns, "left_semi"
        )
        load_records(
            split_json_arrays(pending_files_df), lake, state, load_id, "staged_files"
        )
    return lake.read().drop("load_id")


def history_to_lake_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the provider responses into the lake and return the affected date partitions."""
    work_dir = create_scratch_folder(spark, "merge")
    lake = Lake(work_dir / "lake")
    state = JobState(work_dir / "state")
    existing_df = read_table(spark, data_dir, "lake_readings")
    lake.append(existing_df)
    last_load_id = existing_df.agg(F.max("load_id")).first()[0] or 0
    state.load_cursor.advance(last_load_id)
    affected_days = merge_responses(
        read_table(spark, data_dir, "history_responses"), lake, state
    )
    origin = when(col("load_id") > last_load_id, "new").otherwise("stored")
    return lake.on(affected_days).select(*READING_COLUMNS, origin.alias("origin"))


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake and summarize the rows dropped and retained per day."""
    lake = Lake(create_scratch_folder(spark, "compaction") / "lake")
    return compact_into(read_table(spark, data_dir, "lake_readings"), lake)


def pending_lake_days(
    spark: SparkSession, data_dir: str, cursor: date = CURSOR_DAY
) -> DataFrame:
    """List the lake's date partitions not yet processed by the warehouse, newest first."""
    with temporary_folder(spark, "lake") as lake_dir:
        lake = Lake(lake_dir)
        lake.append(read_table(spark, data_dir, "lake_readings"))
        return materialize(audits.summarize_pending_days(lake.since(cursor)))


def provider_to_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full nightly pipeline from an empty state and return monthly AQI per point."""
    responses_df = read_table(spark, data_dir, "history_responses")
    monthly_df = run_nightly(responses_df, create_scratch_folder(spark, "nightly"))
    return monthly_df.select(
        *POINT_COLUMNS, "year", "month", "days", "readings", "avg_aqi"
    )

"""Named queries that build and maintain the star schema."""

from collections import Counter
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, lit

from airshed.functions.aqi import PM25_BANDS
from airshed.jobs import warehouse as jobs
from airshed.jobs.sync import sync_pending_days
from airshed.operators.readings import filter_date_range
from airshed.operators.star import build_dim_date, build_star
from airshed.plans.defaults import CURSOR_DAY
from airshed.schemas import DAILY_MEAN_COLUMNS, POINT_COLUMNS, READING_KEY
from airshed.sources.lake import Lake
from airshed.sources.scratch import materialize, create_scratch_folder, temporary_folder
from airshed.sources.state import JobState
from airshed.sources.tables import read_table
from airshed.sources.warehouse import ExternalWarehouse, Warehouse, run_sql

_AQI_CATEGORIES = ("good", "moderate", "sensitive", "unhealthy", "very_unhealthy")
_LEVELS_BY_CATEGORY_SQL = """
    WITH classed AS (
        SELECT
            CAST(date_id DIV 10000 AS INT) AS year,
            aqi_level,
            rint(pm25_aqi(pm2_5)) AS index,
            CASE
                WHEN index IS NULL THEN 'unknown'
                WHEN index <= :good THEN 'good'
                WHEN index <= :moderate THEN 'moderate'
                WHEN index <= :sensitive THEN 'sensitive'
                WHEN index <= :unhealthy THEN 'unhealthy'
                WHEN index <= :very_unhealthy THEN 'very_unhealthy'
                ELSE 'hazardous'
            END AS category
        FROM fact_air_quality
        WHERE aqi_level IS NOT NULL
    )
    SELECT
        year,
        aqi_level,
        category,
        count(*) AS readings,
        count(*) / sum(count(*)) OVER (PARTITION BY year, aqi_level) AS share
    FROM classed
    GROUP BY year, aqi_level, category
"""


def dim_date_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the dates that have readings."""
    return build_dim_date(read_table(spark, data_dir, "lake_readings"))


def dim_location_upsert(
    spark: SparkSession, data_dir: str, cursor: date = CURSOR_DAY
) -> DataFrame:
    """Return the location dimension after upserting the locations seen from ``cursor`` onward.

    The upsert runs twice to exercise idempotency.
    """
    readings_df = read_table(spark, data_dir, "lake_readings")
    warehouse = Warehouse(create_scratch_folder(spark, "locations"))
    jobs.add_locations(filter_date_range(readings_df, end=cursor), warehouse)
    existing_df = materialize(
        warehouse.dim_location.read().select(*POINT_COLUMNS, lit(False).alias("added"))
    )
    for _ in range(2):
        jobs.add_locations(filter_date_range(readings_df, start=cursor), warehouse)
    jobs.report_location_id_collisions(warehouse)
    return (
        warehouse.dim_location.read()
        .join(existing_df, list(POINT_COLUMNS), "left")
        .fillna({"added": True})
    )


def star_schema_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from the full lake and return its fact table."""
    warehouse = Warehouse(create_scratch_folder(spark, "build"))
    jobs.build_days(read_table(spark, data_dir, "lake_readings"), warehouse)
    return warehouse.fact.read().drop(*READING_KEY)


def star_schema_incremental_job(
    spark: SparkSession, data_dir: str, second_run_from: date = CURSOR_DAY
) -> DataFrame:
    """Return the daily means after two cursor-based incremental runs.

    Readings from ``second_run_from`` onward are appended to the lake between the runs.
    """
    readings_df = read_table(spark, data_dir, "lake_readings")
    work_dir = create_scratch_folder(spark, "incremental")
    warehouse = Warehouse(work_dir / "warehouse")
    state = JobState(work_dir / "state")
    batches = filter_date_range(readings_df, end=second_run_from), filter_date_range(
        readings_df, start=second_run_from
    )
    with temporary_folder(spark, "lake") as lake_dir:
        for run_number, batch_df in enumerate(batches, start=1):
            Lake(lake_dir).append(batch_df)
            jobs.build_pending_days(
                Lake(lake_dir), warehouse, state, run_number=run_number
            )
    next_cursor = date_from_unix_date(lit(state.date_cursor.get()).cast("int")).alias(
        "next_cursor"
    )
    return warehouse.daily_avg.read().select(
        "date_id", *POINT_COLUMNS, *DAILY_MEAN_COLUMNS, "run_number", next_cursor
    )


def warehouse_connector_sync_job(
    spark: SparkSession, data_dir: str, second_run_from: date = CURSOR_DAY
) -> DataFrame:
    """Run three nightly syncs to an append-only warehouse and report rows sent and stored per table.

    Readings from ``second_run_from`` onward are appended to the lake before the second run, which
    is interrupted after writing the fact table and then restarted. The third run finds no new data.
    """
    readings_df = read_table(spark, data_dir, "lake_readings")
    work_dir = create_scratch_folder(spark, "sync")
    state = JobState(work_dir / "state")
    target = ExternalWarehouse(spark, (work_dir / "target" / "{table}").path)
    aqi_columns = {"fact_air_quality": "aqi", "daily_avg": "daily_avg_aqi"}

    def run_sync(lake: Lake, run_number: int, *interrupt_after: str) -> DataFrame:
        rows_sent = Counter()
        for stop_table in (*interrupt_after, None):
            for table_name, row_count in sync_pending_days(
                lake, target, state, run_number
            ):
                rows_sent[table_name] += row_count
                if table_name == stop_table:
                    break
        summary_dfs = [
            table_df.selectExpr(
                f"{run_number} AS run_number",
                f"'{table_name}' AS table_name",
                f"{rows_sent[table_name]}L AS rows_sent",
                "count(*) AS rows_after",
                f"avg(double({aqi_columns.get(table_name, 'NULL')})) AS mean_aqi",
            )
            for table_name, table_df in target.read()._asdict().items()
        ]
        return materialize(reduce(DataFrame.union, summary_dfs))

    with temporary_folder(spark, "lake") as lake_dir:
        lake = Lake(lake_dir)
        lake.append(filter_date_range(readings_df, end=second_run_from))
        first_run_df = run_sync(lake, 1)
        lake.append(filter_date_range(readings_df, start=second_run_from))
        return first_run_df.union(run_sync(lake, 2, "fact_air_quality")).union(
            run_sync(lake, 3)
        )


def late_load_refresh(
    spark: SparkSession,
    data_dir: str,
    built_at: datetime = datetime(2025, 6, 9, 12, tzinfo=UTC),
    cursor: date = CURSOR_DAY,
) -> DataFrame:
    """Refresh a warehouse built at ``built_at`` with all later loads and return the changes."""
    readings_df = read_table(spark, data_dir, "lake_readings")
    cutoff_load_id = jobs.last_load_before(
        read_table(spark, data_dir, "load_lineage"), built_at
    )
    warehouse = Warehouse(create_scratch_folder(spark, "refresh"))
    if cutoff_load_id is not None:
        jobs.build_days(
            filter_date_range(readings_df, end=cursor).filter(
                col("load_id") <= cutoff_load_id
            ),
            warehouse,
        )
    return jobs.refresh_late_loads(readings_df, warehouse, cutoff_load_id, cursor)


def warehouse_sql_level_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the provider's AQI level against the computed AQI category using SQL."""
    star_schema = build_star(read_table(spark, data_dir, "lake_readings"))
    upper_bounds = {
        category: band.index_high for category, band in zip(_AQI_CATEGORIES, PM25_BANDS)
    }
    return run_sql(star_schema, _LEVELS_BY_CATEGORY_SQL, upper_bounds)

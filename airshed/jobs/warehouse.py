"""Jobs that keep the warehouse up to date.

There are no cross-table transactions. Instead, writes are idempotent and ordered to keep reads
consistent: dimensions, facts, daily means, and finally the cursor.
"""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airshed.functions.clock import Day, ensure_timezone, day_number, utc_date
from airshed.functions.keys import date_from_id, date_id, date_id_of
from airshed.operators.audits import (
    find_colliding_keys,
    summarize_collisions,
    hashed_keys,
)
from airshed.operators.readings import (
    collect_distinct_days,
    filter_date_range,
    filter_days,
)
from airshed.operators.star import (
    build_dim_date,
    build_dim_location,
    daily_means,
    build_partitioned_fact,
    scan_days,
)
from airshed.schemas import POINT_COLUMNS
from airshed.session import run_concurrently
from airshed.sources.files import Folder
from airshed.sources.lake import Lake
from airshed.sources.scratch import materialize
from airshed.sources.state import Cursor, JobState
from airshed.sources.tables import Table
from airshed.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_HASHED_KEY_SCHEMA = (
    "id_name STRING, id INT, lat DOUBLE, lon DOUBLE, date_id BIGINT, hour INT"
)


def add_locations(readings: DataFrame, warehouse: Warehouse) -> None:
    """Insert the points in ``readings`` that are missing from the location dimension."""
    warehouse.dim_location.append_unseen(build_dim_location(readings), POINT_COLUMNS)


def report_location_id_collisions(warehouse: Warehouse) -> DataFrame:
    """Return the locations with a colliding ``location_id``, logging a warning if there are any."""
    points_per_id = F.count("*").over(Window.partitionBy("location_id"))
    collisions = (
        warehouse.dim_location.read()
        .withColumn("points", points_per_id)
        .filter("points > 1")
    )
    if count := collisions.count():
        logger.warning(
            "%d points share a location_id; tell them apart by lat and lon", count
        )
    return collisions


def _read_day_partitions(table: Table, days: list[int]) -> DataFrame:
    return table.read([f"date_id={date_id_of(day)}" for day in days])


def build_days(
    readings: DataFrame, warehouse: Warehouse, run_number: int | None = None
) -> list[int]:
    """Build or rebuild the warehouse for the days in ``readings`` and return those days.

    ``readings`` must contain complete days, which are all processed in one query plan. Daily means
    are computed from the written facts, which is cheaper than deduplicating the lake rows again.
    """
    point_days, rows_per_day = scan_days(readings)
    if not (days := list(rows_per_day)):
        return days
    run_concurrently(
        readings.sparkSession,
        lambda: add_locations(point_days, warehouse),
        lambda: warehouse.dim_date.append_unseen(
            build_dim_date(point_days), ["date_id"]
        ),
    )
    warehouse.fact.replace_partitions(build_partitioned_fact(readings, rows_per_day))
    warehouse.replace_daily_means(
        daily_means(_read_day_partitions(warehouse.fact, days)), run_number
    )
    return days


def build_pending_days(
    lake: Lake,
    warehouse: Warehouse,
    state: JobState | None,
    start: date | None = None,
    run_number: int | None = None,
    today: date | None = None,
) -> list[int]:
    """Build all lake days from ``start`` or the date cursor onward, then advance the cursor."""
    lake.recover()
    first_day = start or (state.date_cursor.get() if state else None)
    days = build_days(lake.since(first_day), warehouse, run_number)
    if state:
        advance_date_cursor(days, state.date_cursor, today)
    return days


def advance_date_cursor(
    days: list[int], cursor: Cursor, today: date | None = None
) -> None:
    """Advance a date cursor to the day after the latest of the processed ``days``.

    Days after ``today`` are ignored; otherwise a single future-dated reading would make later runs
    skip valid days.
    """
    if days := [day for day in days if today is None or day <= day_number(today)]:
        cursor.advance(max(days) + 1)


def last_load_before(lineage: DataFrame, cutoff: datetime) -> int | None:
    """Return the highest ``load_id`` that completed before ``cutoff``."""
    completed_loads = lineage.filter(col("executed_at") < ensure_timezone(cutoff))
    return completed_loads.agg(F.max("load_id")).first()[0]


def refresh_late_loads(
    readings: DataFrame,
    warehouse: Warehouse,
    after_load_id: int | None,
    cursor: Day | None,
) -> DataFrame:
    """Rebuild the days before ``cursor`` that received rows from loads after ``after_load_id``.

    Returns the reading count and mean AQI before and after the refresh for each date and point
    with late-arriving rows.
    """
    late_readings = filter_date_range(readings, end=cursor)
    if after_load_id is not None:
        late_readings = late_readings.filter(col("load_id") > after_load_id)
    days = collect_distinct_days(late_readings)
    join_keys = ["date_id", *POINT_COLUMNS]

    def join_daily_stats(df: DataFrame, suffix: str) -> DataFrame:
        daily_stats = _read_day_partitions(warehouse.daily_avg, days).selectExpr(
            *join_keys,
            f"readings AS readings_{suffix}",
            f"daily_avg_aqi AS aqi_{suffix}",
        )
        return df.join(daily_stats, join_keys, "left").fillna(0, [f"readings_{suffix}"])

    affected_keys = late_readings.select(
        date_id(utc_date("dt")).alias("date_id"), *POINT_COLUMNS
    ).distinct()
    stats_before = materialize(join_daily_stats(affected_keys, "before"))
    build_days(filter_days(readings, days), warehouse)
    metric_columns = ("readings_before", "readings_after", "aqi_before", "aqi_after")
    return join_daily_stats(stats_before, "after").select(
        date_from_id().alias("date"), *POINT_COLUMNS, *metric_columns
    )


def audit_key_collisions(readings: DataFrame, output_folder: Folder) -> DataFrame:
    """Write colliding ids and their natural keys to ``output_folder`` and return summary counts."""
    keys = hashed_keys(readings)
    collisions_table = Table(output_folder / "shared_ids", _HASHED_KEY_SCHEMA)
    collisions_table.overwrite(find_colliding_keys(keys))
    return summarize_collisions(keys, collisions_table.read())

"""Nightly incremental sync to an append-only external warehouse."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airshed.functions.keys import date_id_of
from airshed.jobs.warehouse import advance_date_cursor
from airshed.operators.readings import filter_date_range
from airshed.operators.star import (
    build_dim_date,
    build_dim_location,
    daily_means,
    build_partitioned_fact,
    scan_days,
)
from airshed.schemas import POINT_COLUMNS
from airshed.session import cached
from airshed.sources.lake import Lake
from airshed.sources.state import JobState
from airshed.sources.warehouse import (
    ExternalWarehouse,
    repartition_for_write,
    with_run_number,
)


def sync_pending_days(
    lake: Lake,
    target: ExternalWarehouse,
    state: JobState,
    run_number: int | None = None,
    today: date | None = None,
) -> Iterator[tuple[str, int]]:
    """Append lake days from the target's cursor onward, yielding (table name, rows appended).

    Each append must be atomic, so that the target itself records progress: a restart skips the
    days and points already in a table, and no row is written twice. The cursor advances after the
    last table. Appends can't update daily means, so late-arriving rows for an already synced day
    are not synced, and days from ``today`` onward are deferred until they are complete.
    """
    lake.recover()
    cursor = state.sync_cursor(target.target)
    point_days, rows_per_day = scan_days(
        filter_date_range(lake.read(), cursor.get(), end=today)
    )

    def find_missing_days(table_name: str) -> list[int]:
        existing = filter_by_days(
            target.table(table_name).read(), list(rows_per_day)
        ).select("date_id")
        existing_date_ids = {row.date_id for row in existing.distinct().collect()}
        return [day for day in rows_per_day if date_id_of(day) not in existing_date_ids]

    def filter_by_days(df: DataFrame, days: list[int]) -> DataFrame:
        return df.filter(col("date_id").isin(list(map(date_id_of, days))))

    def append_rows(table_name: str, df: DataFrame) -> tuple[str, int]:
        if not rows_per_day:
            return table_name, 0
        with cached(df):
            if row_count := df.count():
                target.table(table_name).append(df)
        return table_name, row_count

    existing_locations = target.table("dim_location").read()
    yield append_rows(
        "dim_location",
        build_dim_location(point_days).join(
            existing_locations, list(POINT_COLUMNS), "left_anti"
        ),
    )
    yield append_rows(
        "dim_date",
        filter_by_days(build_dim_date(point_days), find_missing_days("dim_date")),
    )
    yield append_rows(
        "fact_air_quality",
        build_partitioned_fact(
            lake.on(find_missing_days("fact_air_quality")), rows_per_day
        ),
    )
    # Compute the means from the synced facts, since the lake may have received more rows.
    facts = filter_by_days(
        target.table("fact_air_quality").read(), find_missing_days("daily_avg")
    )
    yield append_rows(
        "daily_avg",
        repartition_for_write(with_run_number(daily_means(facts), run_number)),
    )
    advance_date_cursor(list(rows_per_day), cursor)

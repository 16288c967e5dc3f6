"""Jobs that write to the lake: loading staged records, merging responses, and compaction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    format_string,
    lit,
    struct,
    to_json,
    unix_date,
)

from airshed.functions.clock import Day, utc_date
from airshed.jobs.checks import check_load
from airshed.jobs.extract import advance_fetch_cursor, iter_pending_loads
from airshed.operators.history import extract_readings
from airshed.operators.quality import LOAD_SUITE
from airshed.operators.readings import collect_distinct_days, get_latest_readings
from airshed.operators.records import (
    deduplicate_by_latest_response,
    get_rejected_records,
    round_readings,
    timestamp_reject_reason,
    parse_typed_records,
)
from airshed.operators.skew import spread
from airshed.schemas import READING_COLUMNS, READING_KEY
from airshed.session import cached, run_concurrently
from airshed.sources.lake import LAKE_COLUMNS, Lake
from airshed.sources.scratch import materialize
from airshed.sources.staging import Staging
from airshed.sources.state import JobState


def _with_load_id(readings: DataFrame, load_id: int) -> DataFrame:
    return readings.select(
        lit(load_id).cast("bigint").alias("load_id"), *READING_COLUMNS
    )


def load_staged(
    staging: Staging, lake: Lake, state: JobState, newest_only: bool = False
) -> None:
    """Load unprocessed staged files, resuming any interrupted load first."""
    for load_id, files in state.pending_loads("load", staging.files()):
        load_records(
            staging.records(files),
            lake,
            state,
            load_id,
            staging.folder.path,
            newest_only,
        )


def load_records(
    records: DataFrame,
    lake: Lake,
    state: JobState,
    load_id: int,
    source: str = "staging",
    newest_only: bool = False,
) -> None:
    """Write staged records to the lake as a single load, then append its lineage row.

    Unreadable files and records missing a timestamp or coordinates are quarantined. Days that fail
    the quality checks are reported but still written. Duplicates are kept unless ``newest_only``
    is set. Retries are idempotent: reusing a ``load_id`` replaces the earlier attempt's rows.
    """
    lake.recover()
    with cached(parse_typed_records(records)) as typed:
        accepted = typed.filter(col("reason").isNull())
        rejected = get_rejected_records(typed).withColumn("load_id", lit(load_id))
        readings = _with_load_id(
            deduplicate_by_latest_response(accepted) if newest_only else accepted,
            load_id,
        )
        existing = lake.on(collect_distinct_days(accepted)).select(*LAKE_COLUMNS)

        def write_readings() -> None:
            if existing.filter(col("load_id") == load_id).isEmpty():
                lake.append(readings)
            else:
                lake.replace_days(
                    existing.filter(col("load_id") != load_id).union(readings)
                )

        run_concurrently(
            records.sparkSession,
            write_readings,
            lambda: check_load(accepted, LOAD_SUITE, state, load_id, per_day=True),
            lambda: state.quarantine.replace_partitions(rejected),
        )
    state.record_load(
        load_id,
        source=source,
        destination=lake.folder.path,
        job="load",
        description="Round staged readings and store them by day",
    )


def merge_responses(responses: DataFrame, lake: Lake, state: JobState) -> list[int]:
    """Upsert unprocessed responses directly into the lake and return the affected days.

    Affected days are deduplicated to one row per reading, with incoming rows replacing existing
    ones. Other partitions are not rewritten. Entries without a valid timestamp are quarantined.
    The fetch cursor advances last, so an interrupted run is safe to retry.
    """
    loads = iter_pending_loads(responses, state, "merge")
    return sorted(
        {
            day
            for load_id, batch in loads
            for day in _merge_load(batch, lake, state, load_id)
        }
    )


def _merge_load(
    responses: DataFrame, lake: Lake, state: JobState, load_id: int
) -> list[int]:
    lake.recover()
    fetched = round_readings(extract_readings(responses)).withColumn(
        "reason", timestamp_reject_reason()
    )
    rejected = fetched.filter("reason IS NOT NULL").select(
        lit(load_id).alias("load_id"),
        format_string("response %d", "response_id").alias("file"),
        "reason",
        to_json(struct(*READING_COLUMNS)).alias("text"),
    )
    incoming = _with_load_id(
        deduplicate_by_latest_response(fetched.filter("reason IS NULL")), load_id
    )
    with cached(fetched), cached(incoming):
        days = collect_distinct_days(incoming)
        existing = get_latest_readings(lake.on(days).select(*LAKE_COLUMNS))
        merged = existing.join(incoming, list(READING_KEY), "left_anti").unionByName(
            incoming
        )
        run_concurrently(
            responses.sparkSession,
            lambda: lake.replace_days(merged),
            lambda: check_load(incoming, LOAD_SUITE, state, load_id, per_day=True),
            lambda: state.quarantine.replace_partitions(rejected),
        )
    state.record_load(
        load_id,
        source="grid history provider",
        destination=lake.folder.path,
        job="merge",
        description="Merge fetched readings into their days",
    )
    advance_fetch_cursor(responses, state)
    return days


def compact_into(readings: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the days in ``readings`` with compacted files of each reading's latest version.

    Returns per-day counts of the rows dropped and the rows read back from the lake.
    """
    date_col = utc_date("dt").alias("date")
    stats_before = materialize(
        spread(readings, *READING_KEY)
        .groupBy(*READING_KEY, "load_id")
        .agg(count("*").alias("copies"))
        .groupBy(date_col)
        .agg(
            F.sum("copies").alias("rows_before"),
            expr(f"count({', '.join(READING_KEY)}, load_id)").alias("versions"),
        )
    )
    lake.replace_days(get_latest_readings(readings.select(*LAKE_COLUMNS)))
    stats_after = (
        lake.on(
            [
                day
                for (day,) in stats_before.select(unix_date("date")).dropna().collect()
            ]
        )
        .groupBy(date_col)
        .agg(
            count("*").alias("rows_after"),
            count_distinct("load_id").alias("load_count"),
        )
    )
    return stats_before.join(stats_after, "date", "left").selectExpr(
        "date",
        "rows_before",
        "rows_before - versions AS exact_copies",
        "versions - rows_after AS superseded",
        "rows_after",
        "load_count",
    )


def compact_lake(lake: Lake, days: Sequence[Day] | None = None) -> DataFrame:
    """Compact the given day partitions in place, or the whole lake if ``days`` is None."""
    lake.recover()
    return compact_into(lake.read() if days is None else lake.on(days), lake)

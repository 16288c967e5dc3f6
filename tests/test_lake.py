"""Tests for lake loads, merges and compaction, including crash recovery and retries."""

import json
import os
import shutil
from datetime import date
from pathlib import Path

import pytest

from airshed.functions.clock import MAX_SECONDS
from airshed.jobs.load import compact_lake, load_records, load_staged, merge_responses
from airshed.operators.records import split_json_arrays
from airshed.plans import sql
from airshed.plans.ingest import staged_record_rejects
from airshed.sources.lake import Lake
from airshed.sources.staging import Staging
from airshed.sources.state import JobState
from airshed.sources.tables import Table
from tests.support import (
    HOUR,
    START_EPOCH_SECONDS,
    START_DAY,
    entry,
    lake_rows,
    make_reading,
    make_response,
    responses,
    run_duckdb_sql,
    table,
    values,
)

JUNE_7_PARTITION = "year=2025/month=6/day=7"


@pytest.fixture
def lake(home):
    return Lake(home / "lake")


@pytest.fixture
def state(home):
    return JobState(home / "state")


def make_record(hour=0, **fields):
    return {
        "dt": START_EPOCH_SECONDS + hour * HOUR,
        "lat": 21.75,
        "lon": 105.0,
        "pm2_5": 10,
    } | fields


def parse_staged_records(spark, *json_texts):
    files = (
        {"file_id": file_id, "json_text": text}
        for file_id, text in enumerate(json_texts)
    )
    return split_json_arrays(table(spark, "file_id BIGINT, json_text STRING", files))


def list_parquet_files(lake, partition=JUNE_7_PARTITION):
    return sorted(Path(lake.folder.path, partition).glob("*.parquet"))


def test_load_coerces_rounds_and_quarantines(spark, lake, state):
    dirty_record = make_record(
        co="1.015", no=0.125, o3="n/a", so2=1e-7, nh3=True, lon="105.004", aqi_level="3"
    )
    invalid_records = [
        make_record(dt="n/a"),
        make_record(dt=START_EPOCH_SECONDS + 0.5),
        make_record(dt=2**62),
        make_record(lat=""),
        7,
    ]
    # The second file is synthetic test data that is deliberately truncated.
    files = (
        json.dumps([dirty_record, dirty_record, *invalid_records]),
        json.dumps([make_record(), make_record()])[:-9],
        "[]",
    )
    load_records(parse_staged_records(spark, *files), lake, state, load_id=5)

    columns = ("load_id", "lon", "co", "nitric_oxide", "o3", "so2", "nh3", "aqi_level")
    assert (
        values(lake.read(), *columns)
        == [(5, 105.0, 1.01, 0.12, None, 0.0, None, None)] * 2
    )
    assert len(list_parquet_files(lake)) == 1
    assert values(state.quarantine.read(), "file", "reason") == [
        ("0", "no_position"),
        *[("0", "no_time")] * 2,
        ("0", "time_out_of_range"),
        ("0", "unreadable_record"),
        ("1", "unreadable_file"),
    ]
    assert files[1] in values(state.quarantine.read(), "text")
    assert values(state.lineage.read(), "load_id", "destination") == [
        (5, lake.folder.path)
    ]


def test_every_sample_record_is_either_loaded_or_rejected(spark, sample_dir):
    def count_rows(query):
        return len(run_duckdb_sql(sample_dir, query))

    malformed_file_count = count_rows(
        "FROM staged_files WHERE NOT json_valid(json_text)"
    )
    record_count = count_rows(sql.prepend_shared_ctes("FROM staged_records"))
    reasons = values(staged_record_rejects(spark, sample_dir), "reason")
    assert reasons.count("unreadable_file") == malformed_file_count > 0
    assert len(reasons) - malformed_file_count == record_count - count_rows(
        sql.load_query_sql("lake_load_job")
    )


def test_days_failing_quality_checks_are_reported_and_still_written(spark, lake, state):
    records_df = parse_staged_records(
        spark, json.dumps([make_record(0, pm2_5=1000), make_record(24, pm2_5=1000.01)])
    )
    load_records(records_df, lake, state, load_id=1)
    assert lake.read().count() == 2
    assert values(state.verdicts.read().select("date", "suite_success").distinct()) == [
        (date(2025, 6, 7), True),
        (date(2025, 6, 8), False),
    ]


def test_load_retry_is_idempotent_and_preserves_other_loads(
    spark, lake, state, stop_once
):
    lake.append(lake_rows(spark, [make_reading(0), make_reading(0)]))
    records_df = parse_staged_records(
        spark, json.dumps([make_record(0), make_record(0), make_record(24)])
    )
    with stop_once(JobState, "record_load"):
        load_records(records_df, lake, state, load_id=2)
    for _ in range(2):
        load_records(records_df, lake, state, load_id=2)
        assert values(lake.read(), "load_id", "day") == [
            (1, 7),
            (1, 7),
            (2, 7),
            (2, 7),
            (2, 8),
        ]
        assert values(state.lineage.read(), "load_id") == [2]


def test_append_ignores_orphaned_task_files(spark, lake):
    lake.append(lake_rows(spark, [make_reading(0)]))
    orphaned_dir = Path(
        lake.folder.path,
        "_temporary/0/task_202506070000_0001_m_000000",
        JUNE_7_PARTITION,
    )
    orphaned_dir.mkdir(parents=True)
    shutil.copy(list_parquet_files(lake)[0], orphaned_dir / "part-killed.parquet")
    lake.append(lake_rows(spark, [make_reading(1)]))
    assert values(lake.read(), "dt") == [
        START_EPOCH_SECONDS,
        START_EPOCH_SECONDS + HOUR,
    ]


@pytest.mark.parametrize("split_bytes", [0, 150, 10_000])
def test_staging_supports_mixed_json_array_and_json_lines_files(
    home, tmp_path, lake, state, split_bytes
):
    folder = tmp_path / "staged files"
    folder.mkdir()
    (folder / "array [1].json").write_text(
        "\n" + json.dumps([make_record(0), make_record(1)], indent=1)
    )
    # The truncated file and the malformed line are synthetic test data.
    (folder / "cut.json").write_text(
        json.dumps([make_record(2), make_record(3)], indent=1)[:-20]
    )
    (folder / "lines.json").write_text(
        f"{json.dumps(make_record(4))}\n\n[oops\n{json.dumps(make_record(5))}"
    )
    (folder / "more.json").write_text(json.dumps([make_record(6)]) + ',"x":2')
    load_staged(Staging(home / "staged files", split_bytes), lake, state)

    assert values(lake.read(), "dt") == [
        START_EPOCH_SECONDS + hour * HOUR for hour in (0, 1, 4, 5)
    ]
    reasons = values(state.quarantine.read(), "reason")
    assert reasons == ["unreadable_file", "unreadable_file", "unreadable_record"]


def write_staged_file(folder, name, *records):
    """Write a staged file with a fixed mtime to simulate a copy that preserves timestamps."""
    file = Path(folder.create().path, name)
    file.write_text(json.dumps(records))
    os.utime(file, (START_EPOCH_SECONDS, START_EPOCH_SECONDS))
    return Staging(folder)


def test_thousands_of_files_load_without_collecting_their_names(
    home, lake, state, monkeypatch
):
    folder = (home / "many").create()
    dataframe_cls = type(home.spark.range(0))
    collected = []
    for hour in range(2000):
        content = [make_record(hour % 48)] if hour % 2 else make_record(hour % 48)
        Path(folder.path, f"{hour}.json").write_text(json.dumps(content))

    def spy_collect(df, original_collect=dataframe_cls.collect):
        collected.extend(rows := original_collect(df))
        return rows

    monkeypatch.setattr(dataframe_cls, "collect", spy_collect)
    load_staged(Staging(folder), lake, state)
    assert (lake.read().count(), len(collected) < 10) == (2000, True)


def test_folders_with_identical_file_mtimes_are_separate_loads(home, lake, state):
    for hour, name in enumerate("ab"):
        load_staged(
            write_staged_file(home / name, "file.json", make_record(hour)), lake, state
        )
    assert values(lake.read(), "dt") == [
        START_EPOCH_SECONDS,
        START_EPOCH_SECONDS + HOUR,
    ]
    assert state.lineage.read().count() == 2


def test_files_arriving_before_or_after_crash_recovery_are_separate_loads(
    home, lake, state, stop_once
):
    staging = write_staged_file(home / "staging", "first.json", make_record(0, pm2_5=1))
    with stop_once(JobState, "record_load"):
        load_staged(staging, lake, state)
    for name, pm2_5 in (("second.json", 2), ("third.json", 3), ("third.json", 3)):
        load_staged(
            write_staged_file(staging.folder, name, make_record(0, pm2_5=pm2_5)),
            lake,
            state,
        )
    assert [pm2_5 for _, pm2_5 in values(lake.read(), "load_id", "pm2_5")] == [1, 2, 3]
    assert state.lineage.read().count() == 3


def test_load_merge_and_compaction_support_full_timestamp_range(spark, lake, state):
    timestamps = [-MAX_SECONDS, -62135596801, START_EPOCH_SECONDS * 1000, MAX_SECONDS]
    load_records(
        parse_staged_records(
            spark, json.dumps([make_record(dt=dt) for dt in timestamps])
        ),
        lake,
        state,
        1,
    )
    expected_partitions = [
        (-290308, 12, 21),
        (0, 12, 31),
        (57401, 9, 1),
        (294247, 1, 10),
    ]
    assert values(lake.read(), "year", "month", "day") == expected_partitions

    entries = [
        entry(0, 7.0) | {"dt": dt}
        for dt in (START_EPOCH_SECONDS * 1000, MAX_SECONDS + 1, None)
    ]
    merge_responses(responses(spark, [make_response(1, entries)]), lake, state)
    assert values(lake.read(), "dt", "pm2_5") == list(zip(timestamps, (10, 10, 7, 10)))
    assert values(state.quarantine.read(), "reason") == ["no_time", "time_out_of_range"]
    assert values(compact_lake(lake), "rows_before", "rows_after") == [(1, 1)] * 4


STORED_READINGS = [
    make_reading(0, 1.0, load_id=2**60, co=5.0),
    make_reading(1, 2.0, load_id=1),
    make_reading(1, 3.0, load_id=2),
    *[make_reading(-1, 4.0)] * 2,
]
FETCHED_RESPONSES = [
    make_response(2, [entry(0, 6.0), entry(0, 7.005), entry(24, None)]),
    make_response(1, [entry(0, 8.0), entry(24, 9.0), {"main": {"aqi": 1}}]),
]
EXPECTED_MERGED_ROWS = [
    *[(START_EPOCH_SECONDS - HOUR, 4.0, None)] * 2,
    (START_EPOCH_SECONDS, 7.0, None),
    (START_EPOCH_SECONDS + HOUR, 3.0, None),
    (START_EPOCH_SECONDS + 24 * HOUR, None, None),
]


def test_merge_upserts_latest_full_row_and_preserves_other_partitions(
    spark, lake, state
):
    lake.append(lake_rows(spark, STORED_READINGS))
    unaffected_files = list_parquet_files(lake, "year=2025/month=6/day=6")
    for affected_days in ([START_DAY, START_DAY + 1], []):
        assert (
            merge_responses(responses(spark, FETCHED_RESPONSES), lake, state)
            == affected_days
        )
        assert values(lake.read(), "dt", "pm2_5", "co") == EXPECTED_MERGED_ROWS
    assert list_parquet_files(lake, "year=2025/month=6/day=6") == unaffected_files
    assert state.lineage.read().count() == 1
    assert state.fetch_cursor.get() == START_EPOCH_SECONDS + 24 * HOUR


def test_crash_during_partition_overwrite_causes_no_data_loss(
    spark, lake, state, stop_once
):
    lake.append(lake_rows(spark, STORED_READINGS))
    with stop_once(
        Lake,
        "_apply",
        partly=lambda: shutil.rmtree(Path(lake.folder.path, JUNE_7_PARTITION)),
    ):
        merge_responses(responses(spark, FETCHED_RESPONSES), lake, state)
    assert state.fetch_cursor.get() is None

    merge_responses(responses(spark, FETCHED_RESPONSES), lake, state)
    assert values(lake.read(), "dt", "pm2_5", "co") == EXPECTED_MERGED_ROWS

    lake.append(lake_rows(spark, [make_reading(5)]))
    lake.recover()
    assert lake.read().count() == len(EXPECTED_MERGED_ROWS) + 1


def test_crash_before_new_partitions_are_written_leaves_lake_unchanged(
    spark, lake, stop_once
):
    lake.append(lake_rows(spark, STORED_READINGS))
    with stop_once(Table, "append"):
        compact_lake(lake)
    lake.recover()
    assert lake.read().count() == len(STORED_READINGS)


def test_compaction_deduplicates_rows_and_merges_files_in_place(spark, lake):
    for load_id, pm2_5 in ((1, 5.0), (1, 5.0), (2, None)):
        lake.append(
            lake_rows(
                spark, [make_reading(0, pm2_5, load_id=load_id), make_reading(load_id)]
            )
        )
    assert len(list_parquet_files(lake)) == 3

    assert values(compact_lake(lake)) == [(date(2025, 6, 7), 6, 2, 1, 3, 2)]
    assert values(
        lake.read().filter(f"dt = {START_EPOCH_SECONDS}"), "load_id", "pm2_5"
    ) == [(2, None)]
    assert len(list_parquet_files(lake)) == 1
    assert values(compact_lake(lake)) == [(date(2025, 6, 7), 3, 0, 0, 3, 2)]


def test_partitions_before_the_cursor_are_pruned(spark, lake):
    lake.append(
        lake_rows(spark, [make_reading(0), make_reading(72), make_reading(24 * 200)])
    )
    list_parquet_files(lake)[0].write_text("Not Parquet: made up for the test.")
    assert values(lake.since(date(2025, 6, 9)), "month", "day") == [(6, 10), (12, 24)]
    assert values(lake.on([date(2025, 6, 10)]), "dt") == [
        START_EPOCH_SECONDS + 72 * HOUR
    ]

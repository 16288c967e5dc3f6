"""Test building, updating, exporting and querying the star schema."""

import struct
from collections import Counter
from datetime import date
from itertools import islice
from pathlib import Path

import pytest

from airshed.functions.geo import Point
from airshed.jobs import nightly
from airshed.jobs import warehouse as jobs
from airshed.jobs.sync import sync_pending_days
from airshed.operators import reports
from airshed.operators.star import build_star
from airshed.plans import quality as quality_plans
from airshed.plans import reports as report_plans
from airshed.plans import warehouse as warehouse_plans
from airshed.plans.sql import prepend_shared_ctes
from airshed.sources.lake import Lake
from airshed.sources.state import Cursor, JobState
from airshed.sources.tables import Table
from airshed.sources.warehouse import ExternalWarehouse, Warehouse, export_star, run_sql
from tests import support
from tests.support import (
    START_EPOCH_SECONDS,
    START_DAY,
    assert_same_rows,
    entry,
    lake_rows,
    murmur3,
    make_reading,
    make_response,
    values,
)

FOUR_READINGS = [
    make_reading(0, 6.0),
    make_reading(1, 12.0),
    make_reading(2, 12.05),
    make_reading(24, 35.5),
]


def location_id(lat, lon):
    return murmur3(struct.pack("<d", lat), struct.pack("<d", lon))


def fact_id(date_id, hour, lat, lon):
    parts = ("<q", date_id), ("<i", hour), ("<i", location_id(lat, lon))
    return murmur3(*(struct.pack(*part) for part in parts))


@pytest.fixture
def warehouse(home):
    return Warehouse(home / "warehouse")


@pytest.fixture(scope="module")
def twins():
    """Return two distinct points whose location IDs collide."""
    points_by_id = {}
    for point in (
        Point(lat / 4, lon / 4) for lat in range(-300, 300) for lon in range(-700, 700)
    ):
        if (
            existing_point := points_by_id.setdefault(location_id(*point), point)
        ) != point:
            return existing_point, point
    raise AssertionError("no collision on the grid")


def collect_star_rows(star):
    return [values(df.drop("run_number")) for df in star]


def assert_equals_full_build(warehouse, readings_df):
    for actual, expected in zip(
        collect_star_rows(warehouse.read()), collect_star_rows(build_star(readings_df))
    ):
        assert_same_rows(actual, expected)


def test_reports_on_four_readings(spark):
    star = build_star(
        lake_rows(spark, [*FOUR_READINGS, make_reading(0, 99.0, lat=16.0)])
    )
    point = Point(21.75, 105.0)
    hourly_rows = reports.get_hourly_readings_by_key(
        star.fact_air_quality, 20250607, 688953053
    ).collect()
    assert [(row.hour, row.aqi) for row in hourly_rows] == [(0, 25), (1, 50), (2, 8.5)]
    summary_df = reports.compute_daily_summary(star.fact_air_quality).filter(
        "lat = 21.75"
    )
    assert values(summary_df, "readings", "mean_aqi", "std_aqi") == [
        (1, 101, None),
        (3, pytest.approx(27.8333, abs=1e-4), pytest.approx(20.8946, abs=1e-4)),
    ]
    monthly_report_rows = reports.build_monthly_report(
        star.daily_avg, 2025, 6, point
    ).collect()
    assert [row.date for row in monthly_report_rows] == [
        date(2025, 6, 7),
        date(2025, 6, 8),
    ]
    yearly_report_df = reports.build_yearly_report(star.daily_avg, 2025, point)
    assert values(yearly_report_df, "month", "avg_aqi", "avg_so2") == [(6, 64.42, None)]


def test_points_with_colliding_ids_are_not_merged(spark, home, warehouse, twins):
    rows = [
        make_reading(0, pm2_5, **point._asdict())
        for point, pm2_5 in zip(twins, (6.0, 12.0))
    ]
    jobs.build_days(lake_rows(spark, rows), warehouse)
    star = warehouse.read()
    expected = [(*twins[0], 25), (*twins[1], 50)]
    assert (
        values(
            reports.build_yearly_report(star.daily_avg, 2025), "lat", "lon", "avg_aqi"
        )
        == expected
    )
    assert values(jobs.report_location_id_collisions(warehouse), "lat", "lon") == list(
        twins
    )

    star_with_duplicates = star._replace(
        dim_location=star.dim_location.union(star.dim_location),
        dim_date=star.dim_date.union(star.dim_date),
    )
    for point, expected_profile in ((None, expected), (twins[1], expected[1:])):
        profile_df = reports.get_hourly_profile(
            star_with_duplicates, date(2025, 6, 7), point
        )
        assert values(profile_df, "lat", "lon", "aqi") == expected_profile

    totals_df = jobs.audit_key_collisions(
        lake_rows(spark, [*rows, make_reading(0), make_reading(0.5)]), home
    )
    assert values(totals_df) == [("fact_id", 3, 2, 1, 2), ("location_id", 3, 2, 1, 2)]
    assert spark.read.parquet((home / "shared_ids").path).count() == 4


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_build_is_idempotent(spark, home, file_format):
    warehouse = Warehouse(home, file_format)
    readings_df = lake_rows(spark, FOUR_READINGS)
    for _ in range(2):
        jobs.build_days(readings_df, warehouse)
    assert_equals_full_build(warehouse, readings_df)


def test_incremental_build_resumes_without_rewriting_earlier_partitions(
    spark, home, warehouse, stop_once
):
    lake = Lake(home / "lake")
    state = JobState(home / "state")

    def list_files(pattern):
        return sorted(Path(warehouse.folder.path).glob(pattern))

    lake.append(lake_rows(spark, FOUR_READINGS))
    jobs.build_pending_days(lake, warehouse, state)
    first_day_files = list_files("*/date_id=20250607/*")

    lake.append(lake_rows(spark, [make_reading(48), make_reading(72, lat=8.1)]))
    with stop_once(Cursor, "advance"):
        jobs.build_pending_days(lake, warehouse, state)
    assert state.date_cursor.get() == START_DAY + 2
    assert jobs.build_pending_days(lake, warehouse, state) == [
        START_DAY + 2,
        START_DAY + 3,
    ]
    assert list_files("*/date_id=20250607/*") == first_day_files
    assert_equals_full_build(warehouse, lake.read())

    all_files = list_files("**/*")
    assert jobs.build_pending_days(lake, warehouse, state) == []
    assert (list_files("**/*"), state.date_cursor.get()) == (all_files, START_DAY + 4)


def test_refresh_overwrites_only_partitions_with_late_rows(spark, warehouse):
    jobs.build_days(lake_rows(spark, FOUR_READINGS), warehouse)
    unaffected_files = sorted(Path(warehouse.folder.path).glob("*/date_id=20250608/*"))
    late_rows = [
        make_reading(2, None, load_id=2),
        make_reading(3, 6.0, load_id=2, lat=9.0),
    ]
    readings_df = lake_rows(
        spark, [*FOUR_READINGS, *late_rows, make_reading(48, load_id=2)]
    )

    changes_df = jobs.refresh_late_loads(
        readings_df, warehouse, 1, cursor=date(2025, 6, 9)
    )
    assert values(changes_df.drop("date", "lon")) == [
        (9.0, 0, 1, None, 25),
        (21.75, 3, 3, pytest.approx(83.5 / 3), 37.5),
    ]
    jobs.refresh_late_loads(readings_df, warehouse, 1, cursor=date(2025, 6, 9))
    assert (
        sorted(Path(warehouse.folder.path).glob("*/date_id=20250608/*"))
        == unaffected_files
    )
    assert_equals_full_build(warehouse, lake_rows(spark, [*FOUR_READINGS, *late_rows]))


def test_export_fully_overwrites_previous_export(spark, home):
    for rows in ([make_reading(-48, lat=9.0)], FOUR_READINGS):
        summary_df = export_star(
            build_star(lake_rows(spark, rows)), (home / "{table}").path
        )
    assert (home / "fact_air_quality/date_id=20250608").exists()
    assert values(summary_df) == [
        ("daily_avg", 2, 20250607, 20250608),
        ("dim_date", 2, 20250607, 20250608),
        ("dim_location", 1, None, None),
        ("fact_air_quality", 4, 20250607, 20250608),
    ]


def test_export_reads_row_counts_from_target(spark, home, monkeypatch):
    monkeypatch.setattr(Table, "overwrite", lambda *_: None)
    summary_df = export_star(
        build_star(lake_rows(spark, FOUR_READINGS)), (home / "{table}").path
    )
    assert values(summary_df, "row_count") == [0] * 4


def test_sync_interrupted_after_any_append_writes_rows_exactly_once(spark, home):
    lake = Lake(home / "lake")
    state = JobState(home / "state")
    options = {"compression": "zlib", "daily_avg:compression": "lz4"}
    target = ExternalWarehouse(spark, (home / "out/{table}").path, "orc", options)
    lake.append(lake_rows(spark, FOUR_READINGS))
    assert [row_count for _, row_count in sync_pending_days(lake, target, state)] == [
        1,
        2,
        4,
        2,
    ]
    initial_files = set(Path(home.path, "out").rglob("*.orc"))
    assert {
        ("daily_avg" in file.parts, file.suffixes[-2]) for file in initial_files
    } == {
        (False, ".zlib"),
        (True, ".lz4"),
    }

    lake.append(
        lake_rows(
            spark, [make_reading(48), make_reading(48.5), make_reading(48, lat=9.0)]
        )
    )
    rows_written = Counter()
    for max_appends in (1, 2, 3, 4, 5, 5):
        rows_written.update(
            dict(islice(sync_pending_days(lake, target, state), max_appends))
        )
    assert list(rows_written.values()) == [1, 1, 3, 2]
    assert initial_files < set(Path(home.path, "out").rglob("*.orc"))
    assert_equals_full_build(target, lake.read())


def test_sync_defers_incomplete_day(spark, home):
    lake = Lake(home / "lake")
    state = JobState(home / "state")
    target = ExternalWarehouse(spark, (home / "{table}").path)
    for new_rows, day_of_month in (
        ([make_reading(0), make_reading(24)], 8),
        ([make_reading(25)], 9),
    ):
        lake.append(lake_rows(spark, new_rows))
        list(sync_pending_days(lake, target, state, today=date(2025, 6, day_of_month)))
    assert_equals_full_build(target, lake.read())


def test_sync_accepts_data_source_class_name(spark, home):
    format_class = (
        "org.apache.spark.sql.execution.datasources.parquet.ParquetFileFormat"
    )
    lake = Lake(home / "lake")
    target = ExternalWarehouse(spark, (home / "{table}").path, format_class)
    export_star(Warehouse(home / "none").read(), target.target, format_class)
    lake.append(lake_rows(spark, FOUR_READINGS))
    list(sync_pending_days(lake, target, JobState(home / "state")))
    assert_equals_full_build(target, lake.read())


def test_millisecond_timestamp_is_loaded_without_affecting_cursor(
    spark, home, warehouse
):
    lake = Lake(home / "lake")
    state = JobState(home / "state")
    lake.append(
        lake_rows(
            spark,
            [
                make_reading(0),
                make_reading(dt=START_EPOCH_SECONDS * 1000),
                make_reading(dt=-(10**11)),
            ],
        )
    )
    jobs.build_pending_days(lake, warehouse, state, today=date(2025, 6, 8))
    monthly_df = reports.compute_monthly_means(warehouse.daily_avg.read())
    assert values(monthly_df, "year", "month") == [(-1199, 2), (2025, 6), (57401, 9)]
    assert state.date_cursor.get() == START_DAY + 1


def test_invalid_date_id_returns_no_rows(spark, sample_dir):
    for date_id in (20250631, 0, -5):
        assert report_plans.daily_page_hours(
            spark, sample_dir, date_id=date_id
        ).isEmpty()


def test_export_rejects_target_without_table_placeholder(spark, home):
    with pytest.raises(ValueError, match="placeholder"):
        export_star(build_star(lake_rows(spark, FOUR_READINGS)), home.path)


def test_sql_resolves_tables_aqi_function_and_bound_parameters(spark):
    query = """
        SELECT hour, pm25_aqi(pm2_5 * :factor) AS scaled, readings, :note AS note
        FROM fact_air_quality
        JOIN daily_avg USING (date_id, location_id)
        JOIN dim_date USING (date_id)
        JOIN dim_location USING (location_id)
        WHERE date = :day AND hour = 0
    """
    parameters = {"factor": 2, "day": date(2025, 6, 7), "note": "it's -- bound"}
    result_df = run_sql(build_star(lake_rows(spark, FOUR_READINGS)), query, parameters)
    assert values(result_df) == [(0, 50, 3, "it's -- bound")]


@pytest.mark.parametrize("stage", ["stage_responses", "load_records", "build_days"])
def test_nightly_pipeline_resumes_from_interrupted_stage(
    spark, home, stop_once, monkeypatch, stage
):
    responses_df = support.responses(
        spark, [make_response(1, [entry(0, 1.0), entry(0, 6.0), entry(24, 12)])]
    )
    with stop_once(nightly, stage):
        nightly.run_nightly(responses_df, home)
    stages = ["stage_responses", "load_records", "build_days"]
    for completed_stage in stages[: stages.index(stage)]:
        monkeypatch.delattr(nightly, completed_stage)

    monthly_df = nightly.run_nightly(responses_df, home)
    assert values(monthly_df, "days", "readings", "avg_aqi") == [(2, 2, 37.5)]
    state = JobState(home / "state")
    assert state.date_cursor.get() == START_DAY + 2
    assert set(values(state.verdicts.read(), "suite")) == {"extract", "load"}
    assert state.lineage.read().count() == 1


def test_next_nightly_run_updates_overlapping_hour(spark, home):
    first_response = make_response(1, [entry(23, 6.0)], hours=(0, 23))
    second_response = make_response(
        2, [entry(23, 12.0), entry(24, 12.0)], hours=(23, 47)
    )
    for response in (first_response, second_response):
        monthly_df = nightly.run_nightly(support.responses(spark, [response]), home)
    assert values(monthly_df, "days", "readings", "avg_aqi") == [(2, 2, 50)]


def test_late_arriving_response_is_stored_once(spark, home):
    early_response = make_response(1, [entry(0, 6.0)])
    late_response = make_response(
        2, [entry(0, 12.0)], lat=9.0, fetched_at=support.at(1)
    )
    for responses in (
        [early_response],
        [early_response, late_response],
        [early_response, late_response],
    ):
        monthly_df = nightly.run_nightly(support.responses(spark, responses), home)
    assert values(monthly_df, "lat", "avg_aqi") == [(9.0, 50), (21.75, 25)]
    assert Lake(home / "lake").read().count() == 2


def query_sample_rows(sample_dir, query):
    return list(
        zip(
            *support.run_duckdb_sql(sample_dir, prepend_shared_ctes(query))
            .to_pydict()
            .values()
        )
    )


def test_sample_facts_have_expected_surrogate_keys(spark, sample_dir):
    columns = "date_id, hour, lat, lon, pm2_5, pm10, o3, so2, no2, co, aqi, aqi_level"
    expected = [
        (
            date_id,
            hour,
            location_id(lat, lon),
            *measures,
            fact_id(date_id, hour, lat, lon),
        )
        for date_id, hour, lat, lon, *measures in query_sample_rows(
            sample_dir, f"SELECT {columns} FROM current_readings"
        )
    ]
    assert_same_rows(
        values(warehouse_plans.star_schema_build_job(spark, sample_dir)), expected
    )


def test_sample_locations_are_upserted_without_duplicates(spark, sample_dir):
    query = "SELECT lat, lon, min(date) >= DATE '2025-06-09' FROM dated_readings GROUP BY lat, lon"
    expected = [
        (*point, location_id(*point), is_new)
        for *point, is_new in query_sample_rows(sample_dir, query)
    ]
    assert values(warehouse_plans.dim_location_upsert(spark, sample_dir)) == sorted(
        expected
    )


def test_sample_collisions_are_counted(spark, sample_dir):
    def compute_collision_stats(ids):
        keys_per_id = Counter(ids).values()
        colliding_key_counts = [count for count in keys_per_id if count > 1]
        return (
            sum(keys_per_id),
            len(keys_per_id),
            len(colliding_key_counts),
            sum(colliding_key_counts),
        )

    natural_keys = query_sample_rows(
        sample_dir, "SELECT DISTINCT date_id, hour, lat, lon FROM dated_readings"
    )
    assert values(quality_plans.surrogate_key_collisions(spark, sample_dir)) == [
        ("fact_id", *compute_collision_stats(fact_id(*key) for key in natural_keys)),
        (
            "location_id",
            *compute_collision_stats(
                location_id(*point) for point in {key[2:] for key in natural_keys}
            ),
        ),
    ]

"""Test that task count, not task size, scales with the lake and that plans avoid extra shuffles."""

import re
from datetime import date

import pytest

from airshed.jobs import load
from airshed.operators import skew
from airshed.operators.lattice import spatial_outliers
from airshed.operators.readings import compute_multi_pollutant_aqi
from airshed.operators.sketches import estimate_monthly_percentiles
from airshed.operators.star import build_star
from airshed.operators.storms import compute_storm_exposure
from airshed.schemas import POLLUTANTS, STORM_FIX_SCHEMA
from airshed.sources.lake import Lake
from airshed.sources.scratch import materialize
from airshed.sources.tables import read_table
from airshed.sources.warehouse import Warehouse
from airshed.streaming.grid import start_daily_means
from airshed.streaming.runner import TRIGGER_ONCE
from tests.support import at, lake_rows, make_reading, table, values

NUM_TASKS = 20
# Each aggregation appears twice in a physical plan: partial and final.
TWO_PHASE_AGGREGATE = ["Aggregate"] * 2


@pytest.fixture(scope="module")
def lake_folder(spark, tmp_path_factory):
    """Write two days of synthetic readings at nine locations, each reading in two loads."""
    rows = [
        dict.fromkeys(POLLUTANTS, 1.0 + hour * load_id % 7)
        | make_reading(
            hour,
            5.0 * load_id,
            lat=point_index // 3 / 4,
            lon=point_index % 3 / 4,
            load_id=load_id,
        )
        | {"aqi_level": load_id}
        for hour in range(48)
        for point_index in range(9)
        for load_id in (1, 2)
    ]
    table_path = tmp_path_factory.mktemp("tables") / "lake_readings.parquet"
    lake_rows(spark, rows).coalesce(1).write.parquet(str(table_path))
    return table_path


@pytest.fixture
def lake(spark, lake_folder, monkeypatch):
    """Return the synthetic readings, with the task size lowered so they fill ``NUM_TASKS`` tasks."""
    size_bytes = sum(file.stat().st_size for file in lake_folder.glob("*.parquet"))
    monkeypatch.setattr(skew, "TASK_BYTES", -(-size_bytes // NUM_TASKS))
    return read_table(spark, str(lake_folder.parent), "lake_readings")


@pytest.fixture
def steps(capsys):
    """Return a function that lists a physical plan's steps, starting from the scan.

    Aggregates and windows are listed by name, and shuffles by partition count.
    """

    def get_plan_steps(df):
        df.explain()
        pattern = r"Exchange hashpartitioning\(.*, (\d+)\), |(Aggregate|Window)\b"
        matches = re.findall(pattern, capsys.readouterr().out)
        return [
            name or int(num_partitions) for num_partitions, name in reversed(matches)
        ]

    return get_plan_steps


def test_partition_count_scales_with_input_size_when_known(spark, lake, steps):
    parallelism = spark.sparkContext.defaultParallelism
    assert steps(skew.spread(lake, "dt")) == [max(NUM_TASKS, parallelism)]
    assert steps(skew.spread(lake, "dt", like=lake.union(lake))) == [
        max(2 * NUM_TASKS, parallelism)
    ]
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,)]), "dt BIGINT"
    )
    assert steps(skew.spread(unknown_size_df, "dt")) == [8]


def test_cells_around_storms_are_not_broadcast(spark, lake, home, capsys):
    storm_fix = {"storm_id": "A", "observed_at": at(30), "lat": 0.25, "lon": 0.25}
    table(spark, STORM_FIX_SCHEMA, [storm_fix]).write.parquet(
        (home / "storm_tracks.parquet").path
    )
    exposure_df = compute_storm_exposure(
        read_table(spark, home.path, "storm_tracks"), lake
    )
    exposure_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert values(exposure_df) == [("A", 9, 9, 10.0, 10.0)]


@pytest.fixture
def dealt(spark):
    """Return the expected ``steps`` for a size-based repartition followed by an aggregation."""
    return [max(NUM_TASKS, spark.sparkContext.defaultParallelism), *TWO_PHASE_AGGREGATE]


def test_spatial_outliers_repartitions_by_input_size(lake, steps, dealt):
    assert steps(spatial_outliers(lake)) == dealt * 2


def test_facts_and_daily_means_use_one_shuffle(lake, steps, dealt):
    star = build_star(lake)
    assert steps(star.fact_air_quality) == dealt
    assert steps(star.daily_avg) == dealt + TWO_PHASE_AGGREGATE
    assert values(star.daily_avg, "readings", "daily_avg_pm2_5") == [(24, 10.0)] * 18


@pytest.fixture
def stored_steps(steps, monkeypatch):
    """Return a function that patches modules to record the ``steps`` of each ``materialize`` call."""

    def capture_plans(*modules):
        plans = []

        def record_and_materialize(df):
            plans.append(steps(df))
            return materialize(df)

        for module in modules:
            monkeypatch.setattr(module, "materialize", record_and_materialize)
        return plans

    return capture_plans


def test_compaction_repartitions_before_counting_versions(
    lake, home, stored_steps, dealt
):
    plans = stored_steps(load)
    summary_df = load.compact_into(lake, Lake(home / "lake"))
    assert values(summary_df.drop("date")) == [(432, 0, 216, 216, 1)] * 2
    assert [plan[:4] for plan in plans] == [[*dealt, "Aggregate"]]


def test_ozone_mean_window_repartitions_by_input_size(lake, steps, dealt):
    assert steps(compute_multi_pollutant_aqi(lake)) == [*dealt, dealt[0], "Window"]


def test_micro_batch_daily_means_use_one_shuffle(lake, home, steps, monkeypatch):
    plans, source_lake = [], Lake(home / "lake")
    monkeypatch.setattr(
        Warehouse,
        "replace_daily_means",
        lambda _, means, run_number: plans.append(steps(means)),
    )
    source_lake.append(lake)
    start_daily_means(
        source_lake, Warehouse(home / "out"), home / "state", TRIGGER_ONCE
    ).awaitTermination()
    assert [plan[1:] for plan in plans] == [TWO_PHASE_AGGREGATE * 2]


def test_deduplication_and_monthly_percentiles_share_one_shuffle(lake, steps, dealt):
    percentiles_df = estimate_monthly_percentiles(lake)
    assert steps(percentiles_df) == dealt + TWO_PHASE_AGGREGATE
    assert values(percentiles_df, "readings", "p50", "p98") == [(48, 10.0, 10.0)] * 9

"""Tests for physical plan properties that affect query scalability."""

import re
from datetime import date
from types import SimpleNamespace

import pytest

from airshed.jobs.warehouse import build_days
from airshed.operators import star
from airshed.operators.readings import filter_date_range, get_hourly_pm25, filter_month
from airshed.operators.reports import build_yearly_report
from airshed.plans import reports, series, spatial, stations
from airshed.plans.catalog import get_named_queries
from airshed.session import configured
from airshed.sources.lake import Lake
from airshed.sources.scratch import get_shared_folder
from airshed.sources.tables import read_table
from airshed.sources.warehouse import Warehouse
from tests.support import lake_rows, make_reading

ANALYSIS_QUERY_NAMES = sorted(
    name
    for name, query in get_named_queries().items()
    if query.__module__
    in {module.__name__ for module in (reports, series, spatial, stations)}
)


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan, with auto-broadcast disabled."""

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield explain


@pytest.mark.parametrize("name", ANALYSIS_QUERY_NAMES)
def test_no_cross_join_forced_broadcast_or_row_wise_python_udf(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(get_named_queries()[name](spark, sample_dir))
    assert not re.findall("CartesianProduct|Broadcast|BatchEvalPython", plan)


def test_yearly_report_prunes_columns_and_pushes_down_year_filter(
    spark, sample_dir, plan_of
):
    plan = plan_of(reports.yearly_report(spark, sample_dir))
    columns = re.findall(r"(\w+):", re.search("ReadSchema: (.*)", plan).group(1))
    assert set(columns) == {"load_id", "dt", "lat", "lon", "pm2_5", "so2", "no2"}
    assert "GreaterThanOrEqual(dt,1735689600), LessThan(dt,1767225600)" in plan


def test_hourly_view_is_lazy_and_uses_hash_aggregation(home, tmp_path, plan_of):
    (tmp_path / "lake_readings.parquet").write_text(
        "Not Parquet: made up for the test."
    )
    plan = plan_of(get_hourly_pm25(read_table(home.spark, home.path, "lake_readings")))
    assert set(re.findall(r"\w+Aggregate", plan)) == {"HashAggregate"}


def test_fact_build_shuffles_once_and_splits_large_days_across_partitions(
    spark, sample_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(star, "FILE_ROWS", 100)
    day_df = filter_date_range(
        read_table(spark, sample_dir, "lake_readings"),
        date(2025, 6, 7),
        date(2025, 6, 8),
    )
    fact_df = star.build_partitioned_fact(day_df, star.scan_days(day_df)[1])
    assert len(re.findall(r"\(\d+\) Exchange", plan_of(fact_df))) == 1
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert fact_df.selectExpr("spark_partition_id()").distinct().count() > 2


def test_date_filters_prune_partitions(spark, home, plan_of):
    lake = Lake(home / "lake")
    warehouse = Warehouse(home / "warehouse")
    lake.append(lake_rows(spark, [make_reading()]))
    build_days(lake.read(), warehouse)
    assert re.search(
        "PartitionFilters: .*make_date", plan_of(lake.since(date(2025, 6, 9)))
    )
    assert re.search(
        "PartitionFilters: .*make_date",
        plan_of(filter_date_range(lake.read(), end=20_000)),
    )
    assert re.search(
        r"PartitionFilters: .*month#\d+ = 4", plan_of(filter_month(lake.read(), 4))
    )
    report_df = build_yearly_report(warehouse.daily_avg.read(), 2025)
    assert re.search("PartitionFilters: .*20250101.*20251231", plan_of(report_df))


def test_shared_folder_requires_checkpoint_dir_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))

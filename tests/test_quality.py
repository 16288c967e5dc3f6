"""Quality rules and audits."""

from airshed.operators import audits
from tests.support import at, lake_rows, make_reading, table, values


def test_revisions_compare_each_version_with_previous(spark):
    versions = [
        (1, 5.0, None),
        (1, 5.0, None),
        (2, 5.0, None),
        (7, None, 1.0),
        (7, None, 1.0),
    ]
    rows = [
        make_reading(0, pm2_5, load_id=load_id, co=co)
        for load_id, pm2_5, co in versions
    ]
    result_df = audits.find_revisions(lake_rows(spark, rows)).drop("dt", "lat", "lon")
    assert values(result_df) == [(7, 2, "co,pm2_5", 5.0, None)]


def test_lineage_statuses(spark):
    lineage = [{"load_id": load_id, "executed_at": at()} for load_id in (1, 2, 2, 3, 3)]
    result_df = audits.reconcile_lineage(
        lake_rows(
            spark, [make_reading(load_id=load_id) for load_id in (1, 2, 2, 2, 4)]
        ),
        table(spark, "load_id BIGINT, executed_at TIMESTAMP", lineage),
    )
    assert values(result_df, "load_id", "lineage_rows", "lake_rows", "status") == [
        (1, 1, 1, "ok"),
        (2, 2, 3, "repeated"),
        (3, 2, 0, "no_data"),
        (4, 0, 1, "no_lineage"),
    ]

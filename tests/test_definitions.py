"""Check each named query that has a SQL definition against the result of that SQL."""

import pytest

from airshed.plans import sql
from airshed.plans.catalog import get_named_queries
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def results(spark, sample_dir, run_ahead):
    return run_ahead(
        lambda name: get_named_queries()[name](spark, sample_dir).toArrow()
    )


@pytest.mark.parametrize("name", sql.list_query_names())
def test_query_matches_sql_definition(results, sample_dir, name):
    assert_matches_sql(results[name].result(), sample_dir, sql.load_query_sql(name))

"""Cleanup of temporary folders when a scratch scope exits."""

import pytest

from airshed.sources.scratch import (
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
    stored,
)
from tests.support import values


def test_scope_removes_only_its_own_folders(spark):
    existing_df = stored(spark.range(2))
    output_dir = create_scratch_folder(spark, "output")
    names_before = get_shared_folder(spark).names()
    with scratch_scope(spark):
        intermediate_df = stored(existing_df.union(existing_df))
        with scratch_scope(spark):
            inner_dir = create_scratch_folder(spark, "inner")
        assert not inner_dir.exists()
        result_df = stored(intermediate_df, output_dir / "rows")
    assert get_shared_folder(spark).names() == names_before
    assert (values(existing_df, "id"), values(result_df, "id")) == (
        [0, 1],
        [0, 0, 1, 1],
    )


def test_scope_cleans_up_on_exception(spark):
    with pytest.raises(KeyError), scratch_scope(spark):
        scoped_dir = create_scratch_folder(spark, "inside")
        raise KeyError
    assert not scoped_dir.exists()
    assert create_scratch_folder(spark, "after").path.startswith(
        f"{get_shared_folder(spark).path}/after-"
    )

"""Model tests for tree splitting, bootstrap sampling, binning and degenerate input."""

from datetime import date

import numpy as np
import pytest
from airshed.models import binned_forest, point_forests, profiles
from airshed.sources.tables import read_table
from tests.support import lake_rows, make_reading, values

SATURDAY = date(2025, 6, 14)


def to_pandas(df):
    return df.toArrow().to_pandas()


def mean_squared_error(predicted, actual):
    return ((predicted - actual) ** 2).mean()


def test_trees_match_recursive_reference():
    def grow_reference_tree(counts, sums):
        def compute_gain(child):
            return sums[child].sum() ** 2 / counts[child].sum()

        splits = [(np.s_[:index], np.s_[index:]) for index in range(1, counts.shape[0])]
        splits += [
            (np.s_[:, :index], np.s_[:, index:]) for index in range(1, counts.shape[1])
        ]
        splits = [
            split for split in splits if all(counts[child].any() for child in split)
        ]
        predictions = np.full(counts.shape, sums.sum() / counts.sum())
        if splits:
            scores = np.array([sum(map(compute_gain, split)) for split in splits])
            best_indices = np.flatnonzero(np.isclose(scores, scores.max(), rtol=1e-12))
            for child in splits[best_indices[len(best_indices) // 2]]:
                predictions[child] = grow_reference_tree(counts[child], sums[child])
        return predictions

    rng = np.random.default_rng(1)
    counts = np.stack([rng.poisson(density, (7, 24)) for density in (0.05, 0.3, 1, 9)])
    sums = counts * rng.uniform(0, 300, counts.shape)
    expected = [grow_reference_tree(*tree_stats) for tree_stats in zip(counts, sums)]
    assert point_forests.grow_trees(counts, sums) == pytest.approx(np.array(expected))


def test_bootstrap_weights_are_independent_across_trees():
    weights = point_forests.poisson_weights(np.arange(20_000), trees=10)
    assert np.cov(weights.T) == pytest.approx(np.eye(10), abs=0.05)
    assert (weights.mean(), (weights == 0).mean()) == pytest.approx(
        (1, 1 / np.e), abs=0.01
    )


def test_high_cardinality_features_use_equal_frequency_bins(spark):
    df = spark.range(320).selectExpr(
        "id AS many", "least(id, 2) AS few", "1 AS constant"
    )
    edges = binned_forest.compute_bin_edges(df, df.columns)
    assert edges == {
        "many": list(np.arange(9.5, 310, 10)),
        "few": [0.5, 1.5],
        "constant": [],
    }


@pytest.mark.parametrize(
    ("peaks", "clusters"), [([3], [0]), ([3, 3], [0, 0]), ([9, 3, 9], [0, 1, 0])]
)
def test_cluster_count_is_capped_by_distinct_profiles(spark, peaks, clusters):
    rows = [make_reading(hour, 0.0, lat=50.0) for hour in range(24)]
    rows += [make_reading(hour, lat=51.0) for hour in range(23)]
    for lat, peak_hour in enumerate(peaks):
        rows += [
            make_reading(hour, 25.0 if hour == peak_hour else 1.0, lat=float(lat))
            for hour in range(24)
        ]
    actual = values(
        profiles.cluster_profiles(lake_rows(spark, rows)), "lat", "cluster", "distance"
    )
    assert actual == [(lat, cluster, 0) for lat, cluster in enumerate(clusters)]

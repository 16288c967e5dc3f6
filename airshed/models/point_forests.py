"""One random forest per grid point, trained on day of week and hour.

MLlib distributes a single model across the cluster, whereas this needs one small model per point.
Sampling uses a Poisson bootstrap, which gives each example a weight for each tree. A regression tree
needs only the weighted counts and sums by weekday and hour, so each point's examples are
pre-aggregated to 168 rows before fitting, regardless of input size.
"""

import math
import sys
from collections.abc import Iterator
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from airshed.functions.clock import day_of_week
from airshed.models.examples import SEED, TREES, draw
from airshed.schemas import POINT_COLUMNS

_WEEK_SHAPE = (7, 24)
_TOTALS_SCHEMA = """
    lat DOUBLE, lon DOUBLE, slot INT, examples BIGINT, lowest DOUBLE, highest DOUBLE,
    counts ARRAY<INT>, sums ARRAY<DOUBLE>
"""
# CDF of the Poisson distribution with mean 1, evaluated at 0, 1, 2 and so on.
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(weight) for weight in range(20)])
_FORECAST_SCHEMA = """
    lat DOUBLE, lon DOUBLE, day_of_week INT, hour INT, examples BIGINT, predicted_aqi DOUBLE
"""

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def weekly_forecasts(
    examples: DataFrame, min_examples: int = 24, trees: int = TREES, seed: int = SEED
) -> DataFrame:
    """Fit a forest per point and return its predictions for all 168 weekday-hour combinations."""

    def fit_predict(totals: pa.Table) -> pa.Table:
        columns = {name: totals[name].combine_chunks() for name in totals.column_names}
        counts, sums = stats = np.zeros((2, np.prod(_WEEK_SHAPE), trees))
        for by_slot, name in zip(stats, ("counts", "sums")):
            by_tree = columns[name].flatten().to_numpy().reshape(-1, trees)
            np.add.at(by_slot, columns["slot"].to_numpy(), by_tree)
        has_samples = counts.any(axis=0)
        predictions = grow_trees(
            *(arr.T[has_samples].reshape(-1, *_WEEK_SHAPE) for arr in (counts, sums))
        ).mean(axis=0)
        days, hours = np.indices(_WEEK_SHAPE, dtype=np.int32).reshape(2, -1)
        label_range = np.min(columns["lowest"]), np.max(columns["highest"])
        return pa.table(
            {
                **{
                    axis: pa.repeat(columns[axis][0], predictions.size)
                    for axis in POINT_COLUMNS
                },
                "day_of_week": days + 1,
                "hour": hours,
                "examples": np.full(
                    predictions.size, columns["examples"].sum().as_py()
                ),
                "predicted_aqi": predictions.ravel().clip(*label_range),
            }
        )

    # Pin the partition count: AQE would coalesce this small input, ignoring the cost of fitting.
    num_partitions = int(examples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slot = expr("(day_of_week - 1) * 24 + hour AS slot")
    return (
        examples.select(
            *POINT_COLUMNS, slot, "aqi", draw("bootstrap", seed).alias("draw")
        )
        .repartition(num_partitions, *POINT_COLUMNS, "slot")
        .sortWithinPartitions(*POINT_COLUMNS, "slot", "draw")
        .mapInArrow(partial(_bootstrap_totals, trees=trees), _TOTALS_SCHEMA)
        .repartition(num_partitions, *POINT_COLUMNS)
        .groupBy(*POINT_COLUMNS)
        .applyInArrow(fit_predict, _FORECAST_SCHEMA)
        .filter(col("examples") >= min_examples)
    )


def forecast_map(forecasts: DataFrame, day: date) -> DataFrame:
    """Return each point's predicted AQI for each UTC hour of ``day``."""
    return forecasts.filter(col("day_of_week") == day_of_week(lit(day))).drop(
        "day_of_week"
    )


def poisson_weights(seeds: np.ndarray, trees: int) -> np.ndarray:
    """Generate a bootstrap weight per example and tree, using SplitMix64 seeded per example."""
    state = (
        seeds.view(np.uint64)[:, None]
        + np.arange(trees, dtype=np.uint64) * 0x9E3779B97F4A7C15
    )
    state = (state ^ state >> 30) * 0xBF58476D1CE4E5B9
    state = (state ^ state >> 27) * 0x94D049BB133111EB
    return np.searchsorted(_POISSON_CDF, (state >> 11) / 2**53)


def _bootstrap_totals(
    batches: Iterator[pa.RecordBatch], trees: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate each sorted batch by point and slot into per-tree weighted counts and sums."""
    for batch in batches:
        keys, labels = batch.select([*POINT_COLUMNS, "slot"]), batch["aqi"].to_numpy()
        group_starts = np.flatnonzero(np.diff(keys.columns, prepend=np.inf).any(axis=0))
        weights = poisson_weights(batch["draw"].to_numpy(), trees)
        offsets = np.arange(len(group_starts) + 1) * trees
        counts, sums = (
            np.add.reduceat(arr, group_starts)
            for arr in (weights, weights * labels[:, None])
        )
        totals = {
            "examples": np.diff(group_starts, append=len(batch)),
            "lowest": np.minimum.reduceat(labels, group_starts),
            "highest": np.maximum.reduceat(labels, group_starts),
            "counts": pa.ListArray.from_arrays(
                offsets, counts.astype(np.int32).ravel()
            ),
            "sums": pa.ListArray.from_arrays(offsets, sums.ravel()),
        }
        yield pa.record_batch(
            dict(zip(keys.column_names, keys.take(group_starts).columns)) | totals
        )


def grow_trees(counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Fit full-depth regression trees on counts and sums by tree, day and hour; return predictions.

    Each node is a day-by-hour rectangle, so 2D prefix sums give its count and sum in constant time.
    Nodes are split level by level, each using the split that most reduces the squared error.
    """
    # Pack count (real) and sum (imaginary) into one complex number to halve the lookups.
    prefix = np.pad((counts + 1j * sums).cumsum(1).cumsum(2), [(0, 0), (1, 0), (1, 0)])
    shape, day_stride, prefix = prefix.shape, prefix.shape[2], prefix.ravel()

    def sum_rectangles(
        corner: np.ndarray, days: np.ndarray, hours: np.ndarray
    ) -> np.ndarray:
        bottom_left = corner + days * day_stride
        return (
            prefix[bottom_left + hours]
            - prefix[bottom_left]
            - prefix[corner + hours]
            + prefix[corner]
        )

    deltas = np.zeros(prefix.size)
    nodes = np.array(
        [
            (corner, *_WEEK_SHAPE)
            for corner in range(0, prefix.size, shape[1] * day_stride)
        ]
    ).T
    while nodes.size:
        corner, days, hours = nodes
        node_totals = sum_rectangles(corner, days, hours)
        parent, left_days, left_hours = _enumerate_splits(days, hours)
        left_totals = sum_rectangles(corner[parent], left_days, left_hours)
        best_splits = _select_best_splits(
            parent, left_totals, node_totals[parent] - left_totals
        )

        is_leaf = np.ones(len(corner), dtype=bool)
        is_leaf[parent[best_splits]] = False
        leaf_means = node_totals.imag[is_leaf] / node_totals.real[is_leaf]
        for day_offset, hour_offset, sign in (
            (0, 0, 1),
            (0, 1, -1),
            (1, 0, -1),
            (1, 1, 1),
        ):
            deltas[
                (corner + day_offset * days * day_stride + hour_offset * hours)[is_leaf]
            ] += (sign * leaf_means)

        corner, days, hours = nodes[:, parent[best_splits]]
        day_offset = left_days[best_splits] % days
        hour_offset = left_hours[best_splits] % hours
        right_nodes = [
            corner + day_offset * day_stride + hour_offset,
            days - day_offset,
            hours - hour_offset,
        ]
        nodes = np.hstack(
            [[corner, left_days[best_splits], left_hours[best_splits]], right_nodes]
        )
    return deltas.reshape(shape).cumsum(1).cumsum(2)[:, :-1, :-1]


def _enumerate_splits(
    days: np.ndarray, hours: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the parent node index and left child size (days, hours) of every candidate split."""
    num_splits = days + hours - 2
    parent = np.repeat(np.arange(len(num_splits)), num_splits)
    position = (
        np.arange(1, len(parent) + 1) - (num_splits.cumsum() - num_splits)[parent]
    )
    days, hours = days[parent], hours[parent]
    return (
        parent,
        np.minimum(position, days),
        np.where(position < days, hours, position - days + 1),
    )


def _select_best_splits(
    parent: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the index of each node's best split among those with examples on both sides.

    Splits within a range of empty hours tie, so the middle one is chosen to divide the range evenly.
    """
    valid_splits = np.flatnonzero((left.real > 0) & (right.real > 0))
    parent = parent[valid_splits]
    left = left[valid_splits]
    right = right[valid_splits]
    scores = left.imag**2 / left.real + right.imag**2 / right.real
    max_scores = np.zeros(parent.max(initial=0) + 1)
    np.maximum.at(max_scores, parent, scores)
    best_splits = np.flatnonzero(scores >= max_scores[parent] * (1 - 1e-12))
    group_starts = np.flatnonzero(np.diff(parent[best_splits], prepend=-1))
    return valid_splits[
        best_splits[group_starts + np.diff(group_starts, append=len(best_splits)) // 2]
    ]

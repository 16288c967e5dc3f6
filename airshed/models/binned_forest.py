"""Histogram-based random forest regression on a few features, trained in one pass over the data.

As in MLlib, trees split only at bin edges, and bootstrapping gives every example a Poisson weight
per tree. Examples in the same histogram cell (the same bin for every feature) are inseparable, so a
tree needs only the weighted count and label sum per cell. Spark aggregates these and distributes
the trees across tasks. Weekday, hour and location produce at most 172,032 cells.
"""

import math
import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    arrow_udf,
    broadcast,
    col,
    count,
    expr,
    floor,
    lag,
    lit,
    row_number,
    sort_array,
    when,
)

from airshed.models.examples import draw
from airshed.models.point_forests import poisson_weights
from airshed.operators.skew import spread

MAX_BINS = 32

# Maps each feature to its interior bin edges, in ascending order.
BinEdges = Mapping[str, Sequence[float]]
# One array per field in ``_NODE_FIELD_TYPES``, root first. Cells whose ``feature`` bin is at most
# ``cut`` go to node ``left``, and the rest to ``left + 1``. A leaf points to itself.
Tree = Mapping[str, np.ndarray]

_TOTALS_SCHEMA = "tree INT, cells ARRAY<INT>, counts ARRAY<DOUBLE>, sums ARRAY<DOUBLE>"
_NODE_FIELD_TYPES = {
    "feature": "BIGINT",
    "cut": "BIGINT",
    "left": "BIGINT",
    "value": "DOUBLE",
}

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class BinnedForest(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A pipeline stage that adds ``predicted_aqi``, the mean prediction of its trees."""

    edges = Param(Params._dummy(), "edges", "per feature, the values between its bins")
    trees = Param(Params._dummy(), "trees", "the nodes of each tree")
    depth = Param(Params._dummy(), "depth", "the level at which the trees end")
    labels = Param(
        Params._dummy(), "labels", "the least and the greatest training label"
    )

    def cut_to(self, depth: int) -> "BinnedForest":
        """Return a copy truncated to ``depth``. Splits are greedy, so this matches a refit."""
        return self.copy({self.depth: depth})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        edges, trees, depth, label_range = map(
            self.getOrDefault, ("edges", "trees", "depth", "labels")
        )
        trees = [
            {name: np.array(tree[name]) for name in _NODE_FIELD_TYPES} for tree in trees
        ]
        shape = _histogram_shape(edges)

        @arrow_udf("double")
        def predict(cells: pa.Array) -> pa.Array:
            bins = np.array(np.unravel_index(cells.to_numpy(), shape))
            total = sum(predict_tree(tree, bins, depth) for tree in trees)
            return pa.array((total / len(trees)).clip(*label_range))

        cells_df = dataset.sparkSession.range(math.prod(shape)).toDF("forest_cell")
        predictions_df = broadcast(
            cells_df.withColumn("predicted_aqi", predict("forest_cell"))
        )
        binned_df = dataset.withColumn("forest_cell", _cell_index(edges))
        return binned_df.join(predictions_df, "forest_cell", "left").drop("forest_cell")


def fit_binned_forest(
    examples: DataFrame, features: Sequence[str], trees: int, max_depth: int
) -> BinnedForest:
    """Fit a forest to predict ``aqi`` from all ``examples``, which must not be empty.

    Every split considers every feature.
    """
    label_mean, *label_range = examples.selectExpr(
        "avg(aqi)", "min(aqi)", "max(aqi)"
    ).first()
    edges = compute_bin_edges(examples, features)
    shape = _histogram_shape(edges)

    def fit_tree(totals: pa.Table) -> pa.Table:
        cells, counts, sums = (
            totals[name].combine_chunks().flatten().to_numpy()
            for name in ("cells", "counts", "sums")
        )
        counts = np.bincount(cells, counts)
        sums = np.bincount(cells, sums)
        if not counts.any():
            # A tiny dataset can yield an empty bootstrap sample; fall back to the mean label.
            counts[0], sums[0] = 1, label_mean
        sampled_cells = np.flatnonzero(counts)
        bins = np.array(np.unravel_index(sampled_cells, shape))
        tree = grow_tree(bins, counts[sampled_cells], sums[sampled_cells], max_depth)
        return pa.table(
            {
                "tree": totals["tree"][:1],
                **{name: [tree[name]] for name in _NODE_FIELD_TYPES},
            }
        )

    node_schema = ", ".join(
        f"`{name}` ARRAY<{data_type}>" for name, data_type in _NODE_FIELD_TYPES.items()
    )
    # Set the partition count explicitly: AQE sees only the small data size, not the training cost.
    num_partitions = 2 * examples.sparkSession.sparkContext.defaultParallelism
    binned_df = examples.select(
        _cell_index(edges).alias("cell"), "aqi", draw("bootstrap").alias("draw")
    )
    fitted_trees = (
        spread(binned_df, "cell")
        .sortWithinPartitions("cell", "draw")
        .mapInArrow(partial(_bootstrap_totals, trees=trees), _TOTALS_SCHEMA)
        .repartition(num_partitions, "tree")
        .groupBy("tree")
        .applyInArrow(fit_tree, f"tree INT, {node_schema}")
        .toArrow()
        .sort_by("tree")
    )
    forest = BinnedForest()
    params = {
        "edges": edges,
        "trees": fitted_trees.to_pylist(),
        "depth": max_depth,
        "labels": label_range,
    }
    return forest.copy({forest.getParam(name): value for name, value in params.items()})


def compute_bin_edges(examples: DataFrame, features: Sequence[str]) -> BinEdges:
    """Compute the bin edges of each feature.

    A feature gets one bin per distinct value, or roughly equal-frequency bins if it has more than
    ``MAX_BINS`` values. Each edge is the midpoint between two adjacent values.
    """
    stack_args = ", ".join(f"'{name}', double({name})" for name in features)
    values_df = examples.selectExpr(
        f"stack({len(features)}, {stack_args}) AS (feature, value)"
    )
    feature_window = Window.partitionBy("feature")
    ordered_window = feature_window.orderBy("value")
    mid_rank = F.sum("count").over(ordered_window) - col("count") / 2
    bin_index = when(
        count("*").over(feature_window) <= MAX_BINS, row_number().over(ordered_window)
    ).otherwise(floor(MAX_BINS * mid_rank / F.sum("count").over(feature_window)))
    midpoint = (lag("value").over(ordered_window) + col("value")) / 2
    edge_rows = (
        values_df.groupBy("feature", "value")
        .count()
        .withColumn("bin", bin_index)
        .select("feature", when(col("bin") > lag("bin").over(ordered_window), midpoint))
        .dropna()
        .collect()
    )
    return {
        name: sorted(edge for feature, edge in edge_rows if feature == name)
        for name in features
    }


def _histogram_shape(edges: BinEdges) -> tuple[int, ...]:
    return tuple(len(feature_edges) + 1 for feature_edges in edges.values())


def _cell_index(edges: BinEdges) -> Column:
    """Return the flat index of each row's histogram cell."""
    cell = lit(0)
    for name, feature_edges in edges.items():
        # A comparison per edge would generate a method too long for the JVM to compile.
        value = col(name).cast("double")
        edge_literals = ", ".join(f"'{edge!r}'" for edge in feature_edges)
        edges_with_value = array_append(
            expr(f"array({edge_literals})").cast("array<double>"), value
        )
        cell = (
            cell * (len(feature_edges) + 1)
            + array_position(sort_array(edges_with_value), value)
            - 1
        )
    return cell.cast("int")


def _bootstrap_totals(
    batches: Iterator[pa.RecordBatch], trees: int
) -> Iterator[pa.RecordBatch]:
    """Yield the weighted count and label sum of each run of same-cell rows, per batch and tree."""
    for batch in batches:
        cells, labels = batch["cell"].to_numpy(), batch["aqi"].to_numpy()
        run_starts = np.flatnonzero(np.diff(cells, prepend=-1))
        weights = poisson_weights(batch["draw"].to_numpy(), trees).astype(float)
        counts, sums = (
            np.add.reduceat(values, run_starts)
            for values in (weights, weights * labels[:, None])
        )
        totals = {
            "cells": np.tile(cells[run_starts], trees),
            "counts": counts.T,
            "sums": sums.T,
        }
        offsets = np.arange(trees + 1) * len(run_starts)
        columns = {
            name: pa.ListArray.from_arrays(offsets, values.ravel())
            for name, values in totals.items()
        }
        yield pa.record_batch({"tree": np.arange(trees, dtype=np.int32), **columns})


def grow_tree(
    bins: np.ndarray, counts: np.ndarray, sums: np.ndarray, max_depth: int
) -> Tree:
    """Fit a regression tree from per-cell ``bins`` (one row per feature), counts and label sums.

    The tree grows level by level, and each node uses the split that most reduces squared error.
    """
    levels, level_start, num_nodes = [], 0, 1
    node = np.zeros(len(counts), dtype=np.int64)
    while num_nodes:
        histogram_indices = node * MAX_BINS + bins
        left_count, left_sum = (
            np.stack(
                [
                    np.bincount(indices, weights, num_nodes * MAX_BINS).reshape(
                        -1, MAX_BINS
                    )
                    for indices in histogram_indices
                ],
                1,
            ).cumsum(2)
            for weights in (counts, sums)
        )
        node_count = left_count[:, :, -1:]
        node_sum = left_sum[:, :, -1:]
        count_product = left_count * (node_count - left_count)
        gain = (left_sum * node_count - node_sum * left_count) ** 2 / np.where(
            count_product > 0, count_product, np.inf
        )
        feature, threshold = np.divmod(gain.reshape(num_nodes, -1).argmax(1), MAX_BINS)
        should_split = gain.any(axis=(1, 2)) & (len(levels) < max_depth)
        child_offset = 2 * (should_split.cumsum() - 1)
        left_child = level_start + np.where(
            should_split, num_nodes + child_offset, np.arange(num_nodes)
        )
        levels.append(
            (
                feature,
                np.where(should_split, threshold, MAX_BINS),
                left_child,
                (node_sum / node_count)[:, 0, 0],
            )
        )

        if not should_split.all():
            is_active = should_split[node]
            bins, counts, sums, node = (
                bins[:, is_active],
                counts[is_active],
                sums[is_active],
                node[is_active],
            )
        node = child_offset[node] + (
            bins[feature[node], np.arange(len(node))] > threshold[node]
        )
        level_start, num_nodes = level_start + num_nodes, 2 * should_split.sum()
    return dict(zip(_NODE_FIELD_TYPES, map(np.concatenate, zip(*levels))))


def predict_tree(tree: Tree, bins: np.ndarray, depth: int) -> np.ndarray:
    """Return the prediction for each cell, traversing at most ``depth`` splits."""
    cells = np.arange(bins.shape[1])
    node = np.zeros_like(cells)
    for _ in range(depth):
        node = tree["left"][node] + (
            bins[tree["feature"][node], cells] > tree["cut"][node]
        )
    return tree["value"][node]

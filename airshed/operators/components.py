"""Distributed connected components for graphs of any size."""

import sys
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least, min_by

from airshed.sources.scratch import stored
from airshed.sources.tables import create_empty_df

# Number of Arrow batches of edges that a task processes at once (tens of megabytes).
BATCHES_PER_CHUNK = 32

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Map nodes 0 to ``num_nodes`` - 1 to their component's smallest node, given edges ``src``-``dst``."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        src, dst = src[roots_differ], dst[roots_differ]
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in ``edges`` (``src``, ``dst``) to its component's representative, ``label``.

    The graph is contracted until no edges remain. In each iteration, every node merges into the
    node with the lowest pseudo-random rank among its neighbours and any nodes reachable through
    edges in the same task. This removes a steady fraction of the nodes, so even a long chain takes
    a logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020). Nodes that only have self-loops are omitted.
    """
    mappings = []
    while not (edges := _deduplicate_edges(edges)).isEmpty():
        propose = partial(_propose_labels, seed=len(mappings))
        proposals_df = edges.mapInArrow(
            propose, "node BIGINT, label BIGINT, place BIGINT"
        )
        min_rank_label = min_by("label", "place").alias("label")
        mappings.append(
            mapping_df := stored(proposals_df.groupBy("node").agg(min_rank_label))
        )
        edges = relabel(relabel(edges, "src", mapping_df), "dst", mapping_df)

    labels_df = (
        mappings.pop()
        if mappings
        else create_empty_df(edges.sparkSession, "node BIGINT, label BIGINT")
    )
    for mapping_df in reversed(mappings):
        labels_df = stored(relabel(mapping_df, "label", labels_df))
    return labels_df


def relabel(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` with their labels, leaving unmatched nodes unchanged."""
    joined_df = df.join(labels_df.toDF(column, "replacement"), column, "left")
    return joined_df.withColumn(column, coalesce("replacement", column)).select(
        df.columns
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    return stored(edges.filter("src != dst").select(*endpoints).distinct())


def _propose_labels(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        endpoints = np.stack(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        ranks, first_indices, (src, dst) = np.unique(
            _permute_nodes(endpoints, seed), return_index=True, return_inverse=True
        )
        nodes = endpoints.ravel()[first_indices]
        roots = find_component_roots(len(ranks), src, dst)
        yield pa.record_batch(
            {"node": nodes, "label": nodes[roots], "place": ranks[roots]}
        )


def _permute_nodes(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Return a pseudo-random rank for each node. Every step is bijective, so there are no ties."""
    ranks = nodes.astype(np.uint64)
    for multiplier in np.random.SeedSequence(seed).generate_state(2, np.uint64) | 1:
        ranks = (ranks ^ (ranks >> 32)) * multiplier
    return ranks.view(np.int64)

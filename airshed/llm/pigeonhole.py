"""Hamming distance search over 64-bit fingerprints using the generalized pigeonhole principle.

Split the bits into m partitions, with thresholds of at least -1 that sum to distance - m + 1. Any
two fingerprints within the distance are then within the threshold in at least one partition (Qin et
al., "GPH: Similarity search in Hamming space", 2018). Every such allocation finds all matches, so
each fingerprint uses the one with the lowest estimated cost, avoiding skewed buckets.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    explode,
    expr,
    lit,
    log2,
    posexplode,
    when,
)

from airshed.llm.batches import balanced_spans, concat_ranges
from airshed.operators.components import find_component_roots
from airshed.sources.scratch import stored

FINGERPRINT_BITS = 64
# Maximum bits per histogram block, which bounds the size of the statistics for any corpus.
BLOCK_BITS = 11
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 64
# Buckets with more fingerprints than this are split into cells of roughly this size.
CELL_SIZE = 512

_MAX_BATCH_ROWS = 1 << 19
_CELL_KEY = ["partition", "key", "cell"]


@dataclass(frozen=True)
class BitPartition:
    """A subset of fingerprint bits, divided into blocks.

    ``shares[b][d][v]`` is the fraction of the corpus at Hamming distance d from value v in block b.
    """

    blocks: list[np.ndarray]
    shares: list[np.ndarray]

    @property
    def bits(self) -> np.ndarray:
        """The bit positions in this partition."""
        return np.concatenate(self.blocks)

    @property
    def mask(self) -> int:
        """The partition's bitmask as a signed long."""
        return int(np.bitwise_or.reduce(1 << self.bits))

    def costs(self, fingerprints: np.ndarray, corpus_size: int) -> np.ndarray:
        """Estimate each fingerprint's cost of probing this partition at each threshold from -1 up.

        Candidate estimates assume that the blocks are independent.
        """
        distance_pmf, *other_pmfs = (
            fractions[:, _block_values(fingerprints, block)]
            for block, fractions in zip(self.blocks, self.shares)
        )
        distances = range(len(distance_pmf))
        for block_pmf in other_pmfs:
            distance_pmf = np.array(
                [
                    (distance_pmf[: d + 1] * block_pmf[d::-1]).sum(axis=0)
                    for d in distances
                ]
            )
        probe_counts = np.array(
            [[_hamming_ball_size(len(self.bits), threshold)] for threshold in distances]
        )
        costs = PROBE_COST * probe_counts + corpus_size * distance_pmf.cumsum(axis=0)
        return np.vstack([np.zeros(len(fingerprints)), costs])


def find_spanning_edges(
    fingerprints: DataFrame, distance: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return edges (``src``, ``dst``) spanning the components formed by pairs within ``distance``.

    ``fingerprints`` must be a materialized table of distinct longs. Verification tasks reduce their
    matches to a spanning forest, so a dense cluster's edge count is linear rather than quadratic.
    """
    if not 0 <= distance < FINGERPRINT_BITS:
        raise ValueError(f"The distance must be from 0 to {FINGERPRINT_BITS - 1}.")
    corpus_size = fingerprints.count()
    partitions = plan_partitions(fingerprints, corpus_size, distance)

    masks = array(*(lit(partition.mask).cast("long") for partition in partitions))
    index_df = fingerprints.select(
        "fingerprint", posexplode(masks).alias("partition", "mask")
    )
    index_df = index_df.selectExpr(
        "fingerprint", "partition", "fingerprint & mask AS key"
    )
    generate_probes = partial(
        _generate_probes, partitions=partitions, corpus_size=corpus_size
    )
    probes_df = fingerprints.mapInArrow(
        generate_probes, "fingerprint BIGINT, partition INT, key BIGINT"
    )
    combined_df = index_df.withColumn("indexed", lit(True)).union(
        probes_df.select("*", lit(False))
    )

    large_buckets_df = (
        index_df.groupBy("partition", "key").count().filter(col("count") > cell_size)
    )
    width = ceil(log2(col("count") / cell_size)).cast("int").alias("width")
    skewed_df = stored(large_buckets_df.select("partition", "key", width))
    cells_df = _split_skewed_buckets(
        combined_df.withColumn("mask", masks[col("partition")]), skewed_df, distance
    )
    sorted_df = cells_df.repartition(*_CELL_KEY).sortWithinPartitions(
        *_CELL_KEY, "fingerprint", "indexed"
    )
    return sorted_df.mapInArrow(
        partial(_verify_candidates, distance=distance), "src BIGINT, dst BIGINT"
    )


def plan_partitions(
    fingerprints: DataFrame, size: int, distance: int
) -> list[BitPartition]:
    """Group correlated bits into partitions and compute their statistics in two full scans."""
    cooccurrence = _sum_over_batches(
        fingerprints, _count_bit_cooccurrences, (FINGERPRINT_BITS, FINGERPRINT_BITS)
    ) / max(size, 1)
    bit_groups = group_correlated_bits(cooccurrence, partition_count(size, distance))
    block_groups = [
        np.array_split(bits, -(-len(bits) // BLOCK_BITS)) for bits in bit_groups
    ]
    blocks = [block for group in block_groups for block in group]

    def count_block_values(values: np.ndarray) -> np.ndarray:
        build_histogram = partial(np.bincount, minlength=1 << BLOCK_BITS)
        return np.array(
            [build_histogram(_block_values(values, block)) for block in blocks]
        )

    counts = _sum_over_batches(
        fingerprints, count_block_values, (len(blocks), 1 << BLOCK_BITS)
    )
    fractions = iter(counts / max(size, 1))
    return [
        BitPartition(
            group,
            [
                _shares_by_distance(next(fractions), len(block), distance)
                for block in group
            ],
        )
        for group in block_groups
    ]


def partition_count(size: int, distance: int) -> int:
    """Return the lowest-cost number of bit partitions, assuming uniformly random bits.

    Larger corpora get fewer, wider partitions.
    """

    def estimate_cost(count: int) -> float:
        width = FINGERPRINT_BITS // count
        allocations = np.array_split(np.arange(distance + 1), count)
        n_probes = sum(
            _hamming_ball_size(width, len(allocation) - 1) for allocation in allocations
        )
        return PROBE_COST * (count + n_probes) + size * n_probes / 2**width

    return min(range(1, distance + 2), key=estimate_cost)


def group_correlated_bits(cooccurrence: np.ndarray, count: int) -> list[np.ndarray]:
    """Greedily cluster correlated bits into ``count`` groups of nearly equal size.

    ``cooccurrence`` holds the fraction of fingerprints with each pair of bits set. Each group is
    seeded with the most correlated unassigned bit, then grows by adding the bit most correlated
    with its members.
    """
    means = cooccurrence.diagonal()
    stddevs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    correlation = np.abs(cooccurrence - np.outer(means, means)) / np.outer(
        stddevs, stddevs
    )
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for slots in np.array_split(np.arange(FINGERPRINT_BITS), count):
        group = []
        for _ in slots:
            group.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(np.array(group))
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds for each partition and row.

    ``costs`` is indexed as ``costs[partition, threshold + 1, row]``. The values of threshold + 1
    must sum to a budget of distance + 1. Dynamic programming tracks the minimum cost of allocating
    each budget across the partitions processed so far.
    """
    _, n_budgets, n_rows = costs.shape
    min_costs = np.full((n_budgets, n_rows), np.inf)
    min_costs[0], choices = 0, []
    for partition_costs in costs:
        options = [
            partition_costs[: budget + 1] + min_costs[budget::-1]
            for budget in range(n_budgets)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])

    remaining = np.full(n_rows, n_budgets - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, np.arange(n_rows)])
        remaining = remaining - allocations[-1]
    return np.array(allocations[::-1]) - 1


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, n_flips) for n_flips in range(radius + 1))


def _hamming_ball_masks(bits: Sequence[int], radius: int) -> np.ndarray:
    """Return all bitmasks with at most ``radius`` of the given bits set."""
    bit_values = (1 << np.array(bits, np.int64)).tolist()
    flip_masks = (
        sum(subset)
        for size in range(radius + 1)
        for subset in combinations(bit_values, size)
    )
    return np.fromiter(flip_masks, np.int64)


def _block_values(fingerprints: np.ndarray, block: np.ndarray) -> np.ndarray:
    return ((fingerprints[:, None] >> block & 1) << np.arange(len(block))).sum(axis=1)


def _count_bit_cooccurrences(fingerprints: np.ndarray) -> np.ndarray:
    bits = (fingerprints[:, None] >> np.arange(FINGERPRINT_BITS) & 1).astype(float)
    return bits.T @ bits


def _shares_by_distance(fractions: np.ndarray, width: int, distance: int) -> np.ndarray:
    values = np.arange(1 << width)
    distance_pmf = np.zeros((distance + 1, 1 << width))
    for flip_mask in _hamming_ball_masks(range(width), distance):
        distance_pmf[np.bitwise_count(flip_mask)] += fractions[values ^ flip_mask]
    return distance_pmf


def _sum_over_batches(
    fingerprints: DataFrame, compute_stats: Callable, shape: tuple[int, int]
) -> np.ndarray:
    """Apply ``compute_stats`` to each batch and sum the resulting arrays of the given ``shape``."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            (compute_stats(batch[0].to_numpy()) for batch in batches), np.zeros(shape)
        ).ravel()
        yield pa.record_batch(
            {"place": np.flatnonzero(total), "value": total[total != 0]}
        )

    partial_sums_df = fingerprints.mapInArrow(
        compute_partial_sums, "place BIGINT, value DOUBLE"
    )
    total = np.zeros(shape)
    for flat_idx, value in partial_sums_df.groupBy("place").sum("value").collect():
        total.flat[flat_idx] = value
    return total


def _generate_probes(
    batches: Iterator[pa.RecordBatch], partitions: list[BitPartition], corpus_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield all probe keys within each fingerprint's allocated threshold in each bit partition."""
    for batch in batches:
        values = batch[0].to_numpy()
        costs = np.array(
            [partition.costs(values, corpus_size) for partition in partitions]
        )
        for partition_idx, thresholds in enumerate(allocate_thresholds(costs)):
            partition = partitions[partition_idx]
            for threshold in np.unique(thresholds[thresholds >= 0]):
                flip_masks = _hamming_ball_masks(partition.bits, threshold)
                selected = values[thresholds == threshold]
                for chunk in np.array_split(
                    selected, 1 + len(selected) * len(flip_masks) // _MAX_BATCH_ROWS
                ):
                    keys = ((chunk & partition.mask)[:, None] ^ flip_masks).ravel()
                    columns = (
                        chunk.repeat(len(flip_masks)),
                        np.full(len(keys), partition_idx, np.int32),
                        keys,
                    )
                    yield pa.record_batch(
                        list(columns), names=["fingerprint", "partition", "key"]
                    )


def _split_skewed_buckets(
    df: DataFrame, skewed_df: DataFrame, distance: int
) -> DataFrame:
    """Split each skewed bucket into 2 ** ``width`` cells without losing any matches.

    The cell ID is the bits outside the partition, XOR-folded to ``width`` bits. Flipping one of them
    flips one bit of the cell ID, so a probe is replicated only to cells within its remaining
    distance.
    """
    max_width = skewed_df.agg(F.max("width")).first()[0] or 0
    flip_masks = lit(_hamming_ball_masks(range(max_width), distance))
    cell_id = expr(
        f"aggregate(sequence(0, {FINGERPRINT_BITS - 1}, width), 0L, (cell, shift) -> "
        "cell ^ shiftrightunsigned(fingerprint & ~mask, shift)) & (shiftleft(1L, width) - 1)"
    )
    remaining_distance = expr(
        f"if(indexed, 0, {distance} - bit_count((fingerprint & mask) ^ key))"
    )
    valid_masks = F.filter(
        flip_masks,
        lambda flip: (flip < expr("shiftleft(1L, width)"))
        & (bit_count(flip) <= remaining_distance),
    )
    is_split = col("width").isNotNull()
    with_cell_df = df.join(skewed_df, ["partition", "key"], "left").withColumn(
        "own", when(is_split, cell_id).otherwise(0)
    )
    exploded_df = with_cell_df.withColumn(
        "flip", explode(when(is_split, valid_masks).otherwise(lit([0])))
    )
    return exploded_df.selectExpr(
        "partition", "key", "own ^ flip AS cell", "fingerprint", "indexed"
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each probe with the smaller fingerprints in its cell and yield spanning edges.

    Pairs with larger fingerprints are covered by those fingerprints' own probes. Input must be
    sorted by cell and fingerprint. Only the last cell's index entries carry over to the next batch.
    """
    carryover = np.zeros((5, 0), np.int64)
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        rows = np.hstack([carryover, np.array(columns, np.int64)])
        cell_keys = rows[:3]
        values = rows[3]
        is_indexed = rows[4].astype(bool)
        is_cell_start = np.concatenate(
            [[True], (cell_keys[:, 1:] != cell_keys[:, :-1]).any(axis=0)]
        )
        entry_offsets = is_indexed.cumsum() - is_indexed
        cell_offsets = np.maximum.accumulate(entry_offsets * is_cell_start)
        entries = values[is_indexed]
        probes = values[~is_indexed]
        starts = cell_offsets[~is_indexed]
        sizes = (entry_offsets - cell_offsets)[~is_indexed]
        carryover = rows[:, is_indexed][:, cell_offsets[-1] :]

        edges = np.zeros((2, 0), np.int64)
        for low, high in balanced_spans(sizes, _MAX_BATCH_ROWS):
            left = probes[low:high].repeat(sizes[low:high])
            right = entries[concat_ranges(starts[low:high], sizes[low:high])]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= distance
            edges = _spanning_forest(
                np.hstack([edges, [left[is_match], right[is_match]]])
            )
        yield pa.record_batch({"src": edges[0], "dst": edges[1]})


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    nodes, (left, right) = np.unique(edges, return_inverse=True)
    roots = nodes[find_component_roots(len(nodes), left, right)]
    return np.array([nodes[nodes != roots], roots[nodes != roots]])

"""Tests for SimHash and the pigeonhole search against a brute-force all-pairs comparison."""

import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from airshed.llm import pigeonhole, queries, simhash
from airshed.session import configured
from airshed.sources.scratch import stored
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    load_sample_rows,
)
from tests.support import assert_same_rows, find_connected_components, values

UINT64_MASK = 2**64 - 1


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[^ \t-\r]+", lowercased)
    shingles = [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
    hashes = [
        xxh64_intdigest(" ".join(shingle).encode(), 42)
        for shingle in shingles
        if shingle
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def cluster_fingerprints(fingerprints, distance):
    def get_neighbors(node):
        return [
            other
            for other in fingerprints
            if ((node ^ other) & UINT64_MASK).bit_count() <= distance
        ]

    return find_connected_components(fingerprints, get_neighbors)


def expected_components(rows):
    hashed_rows = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    for component in map(
        set, cluster_fingerprints({fingerprint for _, fingerprint in hashed_rows}, 3)
    ):
        members = [row for row in hashed_rows if row[1] in component]
        min_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from ((*row, min_id) for row in members)


def test_thresholds_minimize_cost_while_guaranteeing_recall():
    costs = np.random.default_rng(1).exponential(size=(4, 5, 50)).cumsum(axis=1)
    thresholds = pigeonhole.allocate_thresholds(costs)
    assert set(thresholds.sum(axis=0)) == {3 - 4 + 1}
    feasible = [
        allocation for allocation in product(range(5), repeat=4) if sum(allocation) == 4
    ]
    for row in range(50):
        min_cost = min(
            costs[range(4), allocation, row].sum() for allocation in feasible
        )
        assert costs[range(4), thresholds[:, row] + 1, row].sum() == pytest.approx(
            min_cost
        )


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(2)
    bits = rng.integers(2, size=(2000, 4))[:, np.arange(64) % 4] ^ (
        rng.random((2000, 64)) < 0.2
    )
    groups = pigeonhole.group_correlated_bits(bits.T @ bits / 2000, 4)
    assert sorted(map(sorted, groups)) == [
        list(range(first, 64, 4)) for first in range(4)
    ]


def test_bit_partition_count_decreases_with_corpus_size():
    assert [pigeonhole.partition_count(10**power, 3) for power in (3, 8, 11)] == [
        4,
        3,
        2,
    ]


@pytest.mark.parametrize(
    ("distance", "partitions", "probe_cost"),
    [(3, 4, 64), (3, 4, 0), (3, 2, 1), (5, 3, 1), (0, 1, 1)],
)
def test_skewed_buckets_preserve_connected_components(
    spark, monkeypatch, distance, partitions, probe_cost
):
    monkeypatch.setattr(pigeonhole, "partition_count", lambda *_: partitions)
    monkeypatch.setattr(pigeonhole, "PROBE_COST", probe_cost)
    rng = random.Random(distance)

    def flip_random_bits(value, bits, count):
        return value ^ sum(1 << bit for bit in rng.sample(bits, count))

    centre = rng.getrandbits(64)
    variable_bits = [63, *rng.sample(range(63), 23)]
    seeds = [
        flip_random_bits(centre, variable_bits, rng.randrange(13)) for _ in range(250)
    ]
    seeds += [rng.getrandbits(64) for _ in range(100)]
    variants = [
        flip_random_bits(seed, range(64), distance + rng.randrange(2)) for seed in seeds
    ]
    signed_hashes = np.unique(np.array(seeds + variants, np.uint64)).view(np.int64)
    fingerprints_df = stored(
        spark.createDataFrame(pa.table({"fingerprint": signed_hashes})).coalesce(2)
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "199"}):
        edges = values(
            pigeonhole.find_spanning_edges(fingerprints_df, distance, cell_size=1)
        )

    def get_neighbors(node):
        return [endpoint for edge in edges if node in edge for endpoint in edge]

    actual = find_connected_components(signed_hashes.tolist(), get_neighbors)
    expected = cluster_fingerprints(signed_hashes.tolist(), distance)
    assert sorted(map(sorted, actual)) == sorted(map(sorted, expected))


def test_dense_cluster_has_bounded_edge_count(spark):
    hypercube_df = stored(spark.range(4096, numPartitions=2).toDF("fingerprint"))
    # Each fingerprint has 298 neighbors within Hamming distance 3.
    assert 4095 <= pigeonhole.find_spanning_edges(hypercube_df, 3).count() < 40 * 4096


def test_deduplicates_edge_case_rows_and_near_duplicates(spark):
    base_text = generate_prose(3000, seed=9)
    rows = [
        *make_edge_case_rows(),
        (82, base_text),
        (81, f"{base_text} More."),
        (83, base_text.upper().replace("É", "é")),
    ]
    docs_df = documents(spark, rows)
    expected = list(expected_components(rows))
    actual = values(simhash.near_duplicates(docs_df))
    assert_same_rows(
        [
            (doc_id, fingerprint & UINT64_MASK, min_id)
            for doc_id, fingerprint, min_id in actual
        ],
        expected,
    )
    assert {min_id for doc_id, _, min_id in actual if doc_id in (81, 82, 83)} == {81}

    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    representatives = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, min_id in expected
        if doc_id == min_id
    }
    assert_same_rows(
        [(doc_id,) for doc_id in values(deduped_df, "doc_id")],
        [(doc_id,) for doc_id, _ in representatives],
    )


def test_empty_input(spark):
    assert values(simhash.near_duplicates(documents(spark, []))) == []


def test_sample_corpus_matches_reference(spark, sample_dir):
    components = expected_components(load_sample_rows(sample_dir))
    expected = [
        (doc_id, f"{fingerprint:016x}", min_id)
        for doc_id, fingerprint, min_id in components
    ]
    assert_same_rows(values(queries.simhash_components(spark, sample_dir)), expected)

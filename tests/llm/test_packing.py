"""Tests for chunking and packing: each token is packed once and swaps reduce the sequence count."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.errors import PythonException

from airshed.llm import packing, queries
from airshed.llm.bins import pack_best_fit_decreasing, improve_packing
from airshed.sources.scratch import stored
from tests.llm.corpus import (
    ids_to_bytes,
    checksum,
    documents,
    make_edge_case_rows,
    load_sample_rows,
)
from tests.support import assert_same_rows, values


def expected_chunks(rows, vocabulary, capacity):
    for doc_id, text in rows:
        ids = [*vocabulary.ids(text), 0]
        ends = sorted(range(len(ids), 0, -capacity))
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, ids[start:end]


def get_fill_levels(packed_df, capacity):
    fill_levels = defaultdict(int)
    for sequence_id, offset, length in values(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == fill_levels[sequence_id]
        fill_levels[sequence_id] += length
    assert max(fill_levels.values()) <= capacity
    return list(fill_levels.values())


def test_best_fit_selects_bin_with_least_remaining_capacity():
    assert pack_best_fit_decreasing([7, 5, 4, 1, 3], 10) == [[0, 4], [1, 2, 3]]


def test_local_search_uses_fewer_bins_than_best_fit():
    sizes = [4, 4, 3, 3, 3, 3]
    assert len(initial_bins := pack_best_fit_decreasing(sizes, 10)) == 3
    assert len(improve_packing(initial_bins, sizes, 10)) == 2


@pytest.mark.parametrize("seed", range(20))
def test_local_search_converges_to_local_optimum(seed):
    rng = random.Random(seed)
    sizes = [rng.randint(1 + seed, 55) for _ in range(60)]

    def get_subset_sums(items, counts):
        return {
            sum(sizes[i] for i in subset)
            for n in counts
            for subset in combinations(items, n)
        }

    bins = improve_packing(
        initial_bins := pack_best_fit_decreasing(sizes, 100), sizes, 100
    )
    assert sorted(sum(bins, [])) == list(range(60))
    bins_by_fill = sorted((sum(sizes[item] for item in items), items) for items in bins)
    assert (bins_by_fill[-1][0] <= 100, len(bins) <= len(initial_bins)) == (True, True)
    for (source_fill, source_bin), (target_fill, target_bin) in combinations(
        bins_by_fill, 2
    ):
        gains = {
            a - b
            for a in get_subset_sums(source_bin, (1, 2))
            for b in get_subset_sums(target_bin, (0, 1, 2))
        }
        assert source_fill == target_fill or not any(
            0 < gain <= 100 - target_fill for gain in gains
        )


def test_packs_edge_case_rows_across_multiple_pools(spark, byte_vocabulary):
    rows = [
        *make_edge_case_rows(),
        *((60 + extra, " the" * (254 + extra)) for extra in (0, 1, 2, 257)),
    ]
    chunks_df = packing.split_into_pieces(
        documents(spark, rows), byte_vocabulary.file, 0, capacity=256
    )
    conflicting_df = chunks_df.selectExpr(
        "*", "'x' AS pool", "'x' AS row", "'x' AS number", "'x' AS offset"
    )
    packed_df = stored(
        packing.pack_pieces(conflicting_df, capacity=256, pool_pieces=100)
    )
    expected = [
        (*chunk, ids_to_bytes(ids))
        for *chunk, ids in expected_chunks(rows, byte_vocabulary, 256)
    ]
    assert_same_rows(values(packed_df, *chunks_df.columns), expected)

    sequences = dict(
        values(packing.assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert sorted(len(ids) // 4 for ids in sequences.values()) == sorted(
        get_fill_levels(packed_df, 256)
    )
    for sequence_id, offset, ids in values(packed_df, "sequence_id", "offset", "ids"):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(PythonException, match="from 1 to 8"):
        packing.pack_pieces(spark.sql("SELECT 9 AS length"), capacity=8).collect()


def test_empty_input(spark, byte_vocabulary):
    chunks_df = packing.split_into_pieces(documents(spark, []), byte_vocabulary.file, 0)
    assert values(packing.pack_pieces(chunks_df)) == []


def test_sample_corpus_packing_is_near_optimal(spark, sample_dir, byte_vocabulary):
    packed_df = stored(queries.packed_pieces(spark, sample_dir))
    chunks = expected_chunks(load_sample_rows(sample_dir), byte_vocabulary, 2048)
    expected = [(*chunk, checksum(ids)) for *chunk, ids in chunks]
    assert_same_rows(values(packed_df.drop("sequence_id", "offset")), expected)
    fill_levels = get_fill_levels(packed_df, 2048)
    assert len(fill_levels) <= sum(fill_levels) / 2048 + 2

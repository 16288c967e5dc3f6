"""Tests for wavelet matrices and the token store built on them, against plain token id lists."""

from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from airshed.llm import queries
from airshed.llm.token_store import TokenStore
from airshed.llm.wavelet import BitPlane, WaveletMatrix
from airshed.session import configured
from tests.llm.corpus import (
    as_ids,
    checksum,
    documents,
    make_edge_case_rows,
    generate_prose,
    load_sample_rows,
)
from tests.support import assert_same_rows, values


@pytest.mark.parametrize("size", [0, 1, 63, 64, 511, 512, 513, 3000])
@pytest.mark.parametrize("density", [0, 0.01, 0.5, 1])
def test_rank_and_select(size, density):
    bits = np.random.default_rng(size).random(size) < density
    plane = BitPlane.of(bits)
    assert plane.rank(np.arange(size + 1)).tolist() == [0, *bits.cumsum()]
    for bit in (0, 1):
        positions = np.flatnonzero(bits == bit)
        assert (
            plane.select(bit, np.arange(len(positions))).tolist() == positions.tolist()
        )


@pytest.mark.parametrize("greatest", [0, 1, 255, 256, 49_407, 2**32 - 1])
def test_wavelet_matrix_decodes_counts_and_locates_every_id(greatest):
    rng = np.random.default_rng(1)
    ids = rng.choice([*rng.integers(greatest + 1, size=20), greatest], 1024).astype(
        np.uint32
    )
    matrix = WaveletMatrix.of(ids)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(1024)).tolist()
        == ids.tolist()
    )
    for token in {*ids.tolist(), -1, 7, 2 * greatest + 2}:
        positions = np.flatnonzero(ids == token).tolist()
        assert (matrix.count(token), matrix.locate(token).tolist()) == (
            len(positions),
            positions,
        )


def test_stores_edge_case_rows_across_multiple_shards(spark, home, word_vocabulary):
    rows = [
        *make_edge_case_rows(),
        *((100 + i, generate_prose(30, i)) for i in range(20)),
    ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        store = TokenStore(home).write(
            documents(spark, rows), word_vocabulary.file, 1, 100
        )
    docs_df = store.with_start(store.documents())
    starts, doc_ids, id_buffers = zip(*values(docs_df, "start", "doc_id", "ids"))
    stored_rows = [
        (doc_id, tuple(as_ids(buffer))) for doc_id, buffer in zip(doc_ids, id_buffers)
    ]
    assert_same_rows(
        stored_rows,
        [(doc_id, (*word_vocabulary.ids(text), 1)) for doc_id, text in rows],
    )
    assert list(doc_ids) == [*sorted(doc_ids[:-2]), None, None]
    assert list(starts) == [0, *accumulate(len(ids) for _, ids in stored_rows)][:-1]

    shard_metadata = [
        pq.read_metadata(file) for file in Path(home.path, "shards").glob("*.parquet")
    ]
    assert len(shard_metadata) > 8
    assert {
        (meta.num_rows, meta.row_group(0).column(4).compression)
        for meta in shard_metadata
    } == {(1, "ZSTD")}

    corpus_ids, (period_id,) = as_ids(b"".join(id_buffers)), word_vocabulary.ids(".")
    for start, end in ((5, 80_000), (len(corpus_ids) - 150, len(corpus_ids) + 1)):
        assert (
            values(store.tokens(start, end)) == list(enumerate(corpus_ids))[start:end]
        )
    query_ids = [1, period_id, 2**20]
    assert values(store.counts(query_ids)) == [
        (token, corpus_ids.count(token)) for token in query_ids
    ]
    occurrences = [
        (doc_id, offset)
        for doc_id, ids in stored_rows
        for offset, token in enumerate(ids)
        if token == period_id
    ]
    assert_same_rows(values(store.occurrences(period_id)), occurrences)


def test_empty_store(spark, home, word_vocabulary):
    store = TokenStore(home).write(documents(spark, []), word_vocabulary.file, 1)
    assert (
        values(store.with_start(store.documents())) == values(store.tokens(0, 9)) == []
    )


def test_sample_corpus_matches_reference(spark, sample_dir, word_vocabulary):
    expected, start = [], 0
    for doc_id, text in sorted(load_sample_rows(sample_dir)):
        ids = [*word_vocabulary.ids(text), 1]
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert values(queries.token_store_contents(spark, sample_dir)) == expected

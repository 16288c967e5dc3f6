"""Tests for the recursive BPE merge queries, using tiktoken as the reference."""

import random
from hashlib import sha256
from itertools import batched

import pyarrow as pa
import pytest
from hypothesis import given, settings

from airshed.llm import byte_bpe, queries
from airshed.llm.vocabularies import read_ranks
from tests.llm.conftest import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ids_to_bytes,
    as_ids,
    documents,
    make_edge_case_rows,
    load_sample_rows,
)
from tests.llm.test_token_counts import TEXTS
from tests.support import assert_same_rows, table, values


@pytest.fixture(scope="module")
def codec(ranks):
    return byte_bpe.BpeCodec(read_ranks(ranks.file))


def assert_round_trip(codec, vocabulary, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert list(map(as_ids, ids.to_pylist())) == list(map(vocabulary.ids, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_random_texts_round_trip(codec, ranks):
    @given(TEXTS)
    @settings(max_examples=100, deadline=None, database=None, derandomize=True)
    def check(texts):
        assert_round_trip(codec, ranks, texts)

    check()


@pytest.mark.parametrize("letters", ["a", "ab", "ACGT", "01", "=-", "\n", "のは"])
def test_overlapping_pairs_merge_left_to_right_at_any_word_length(
    codec, ranks, letters
):
    rng = random.Random(1)
    threshold = byte_bpe.LONG_WORD_THRESHOLD
    lengths = [*range(2, 12), threshold, threshold + 1, 999]
    assert_round_trip(
        codec, ranks, ["".join(rng.choices(letters, k=length)) for length in lengths]
    )


def test_text_spanning_multiple_queries_round_trips(codec, ranks, monkeypatch):
    monkeypatch.setattr(byte_bpe, "QUERY_ROWS", 16)
    assert_round_trip(
        codec, ranks, ["", "unquestionably zigzagging xylophonists, " * 9, "", "z"]
    )


def test_multilingual_vocabulary():
    vocabulary = Vocabulary("byte_bpe_multi_50k.tiktoken")
    codec = byte_bpe.BpeCodec(read_ranks(vocabulary.file))
    assert_round_trip(
        codec, vocabulary, [*EDGE_CASE_TEXTS[1:], "Привет, мир! 안녕하세요 " * 3]
    )


def test_in_vocabulary_word_skips_merges():
    codec = byte_bpe.BpeCodec(
        {bytes([byte]): byte for byte in range(256)} | {b"abc": 256}
    )
    encoded = codec.encode(pa.array(["abc", "abcd"])).to_pylist()
    assert list(map(as_ids, encoded)) == [[256], list(b"abcd")]


def test_decode_rejects_unknown_token_id(codec):
    with pytest.raises(ValueError, match="vocabulary"):
        codec.decode(pa.array([ids_to_bytes([5, 999_999])]))


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), []], ids=["odd rows", "no rows"]
)
def test_documents_round_trip(spark, ranks, rows):
    encoded = byte_bpe.encode_texts(documents(spark, rows), ranks.file).toArrow()
    expected = [(doc_id, ids_to_bytes(ranks.ids(text))) for doc_id, text in rows]
    assert_same_rows(zip(*encoded.to_pydict().values()), expected)
    ids_df = table(
        spark, "doc_id BIGINT, ids BINARY", [*encoded.to_pylist(), {"doc_id": 99}]
    )
    expected = [(doc_id, (text or "").encode()) for doc_id, text in [*rows, (99, None)]]
    assert_same_rows(
        values(byte_bpe.decode_ids(ids_df.coalesce(2), ranks.file)), expected
    )


def test_sample_corpus_round_trips(spark, sample_dir, ranks):
    expected = [
        (
            doc_id,
            len(ids),
            sha256(ids_to_bytes(ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in load_sample_rows(sample_dir)
        for ids in [ranks.ids(text)]
    ]
    assert_same_rows(values(queries.byte_bpe_round_trip(spark, sample_dir)), expected)


def test_pretokenization_matches_tiktoken_across_unicode_versions(codec, ranks):
    # A contraction is one token after a letter or digit, but is split after other characters.
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 97),
    ]
    texts = [
        "".join(f"{chr(code)}'s" for code in batch)
        for batch in batched(code_points, 50)
    ]
    encoded = codec.encode(pa.array(texts)).to_pylist()
    assert [
        text for text, ids in zip(texts, encoded) if as_ids(ids) != ranks.ids(text)
    ] == []

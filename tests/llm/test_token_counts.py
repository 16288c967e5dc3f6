"""Tests that per-word encoding and token counts match the tokenizers library on unsplit texts."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airshed.llm import queries, words
from airshed.llm.batches import balanced_spans
from airshed.llm.token_counts import count_tokens
from airshed.llm.vocabularies import json_encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_ids,
    documents,
    make_edge_case_rows,
    generate_prose,
    load_sample_rows,
)
from tests.support import assert_same_rows, values

FRAGMENTS = sorted(
    {*"".join(EDGE_CASE_TEXTS[1:]), "'s", "'ll", "  ", " the", "<|endoftext|>"}
)
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS + [" ", "\n", "."] * 9)).map("".join)
)


@pytest.mark.parametrize("which", ["word_vocabulary", "byte_vocabulary"])
def test_splitting_text_preserves_tokens(request, which):
    vocabulary = request.getfixturevalue(which)
    encoder = json_encoder(Path(vocabulary.file).read_text(), batch_bytes=24)
    assert encoder.cuts_texts

    @given(TEXTS)
    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    def check(texts):
        expected = list(map(vocabulary.ids, texts))
        batch = pa.array(["x", *texts])[1:]
        assert list(map(as_ids, encoder.encode(batch).to_pylist())) == expected
        assert encoder.lengths(batch).tolist() == list(map(len, expected))

    check()


def test_context_sensitive_tokenizer_disables_text_splitting(byte_vocabulary):
    config = json.loads(Path(byte_vocabulary.file).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = json_encoder(json.dumps(config))
    text = generate_prose(50)
    assert not encoder.cuts_texts
    expected = Tokenizer.from_str(json.dumps(config)).encode(text).ids
    assert list(map(as_ids, encoder.encode(pa.array([text, ""])).to_pylist())) == [
        expected,
        [],
    ]


def test_word_cache_eviction_preserves_tokens(byte_vocabulary, monkeypatch):
    monkeypatch.setattr(words, "KNOWN_WORDS", 20)
    encoder = json_encoder(Path(byte_vocabulary.file).read_text(), 100)
    text = generate_prose(2000)
    assert as_ids(encoder.encode(pa.array([text]))[0].as_py()) == byte_vocabulary.ids(
        text
    )


def test_long_texts_are_split_into_batches_of_similar_byte_size():
    parts, offsets = words.split_long_texts(
        pa.array([generate_prose(5000), "", "short"]), 100
    )
    sizes = np.array([len(part) for part in parts.to_pylist()])
    assert (sizes.max() < 120, offsets[1], offsets[3]) == (True, offsets[2], len(parts))
    batch_sizes = [sizes[start:end].sum() for start, end in balanced_spans(sizes, 2000)]
    assert sum(batch_sizes) == sizes.sum()
    assert 1750 < min(batch_sizes) <= max(batch_sizes) < 2120


def test_counts_edge_case_rows_without_truncation(spark, word_vocabulary):
    counts_df = count_tokens(
        documents(spark, make_edge_case_rows()),
        word_vocabulary.file,
        batch_bytes=20_000,
    )
    expected = [
        (doc_id, len((text or "").encode()), len(word_vocabulary.ids(text)))
        for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(values(counts_df), expected)
    assert values(count_tokens(documents(spark, []), word_vocabulary.file)) == []


def test_invalid_bytes_count_as_replacement_characters(spark, word_vocabulary):
    # Synthetic text containing an invalid UTF-8 byte.
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    expected = [(1, 4, len(word_vocabulary.ids("a�")))]
    assert values(count_tokens(invalid_utf8_df, word_vocabulary.file)) == expected


def test_sample_corpus_matches_reference(spark, sample_dir, word_vocabulary):
    expected = [
        (
            doc_id,
            len(text.encode()),
            count := len(word_vocabulary.ids(text)),
            count > 2048,
        )
        for doc_id, text in load_sample_rows(sample_dir)
    ]
    assert_same_rows(values(queries.token_counts(spark, sample_dir)), expected)

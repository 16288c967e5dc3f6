"""Tests that the token operators match the SentencePiece library's output on unsplit texts."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from airshed.llm.packing import split_into_pieces
from airshed.llm.sentence_pieces import PieceEncoder
from airshed.llm.token_counts import count_tokens
from airshed.llm.token_store import TokenStore
from tests.llm.conftest import Vocabulary
from tests.llm.corpus import (
    ids_to_bytes,
    as_ids,
    documents,
    make_edge_case_rows,
    generate_prose,
)
from tests.llm.test_token_counts import FRAGMENTS
from tests.support import assert_same_rows, values


@pytest.fixture(scope="module")
def model():
    return Vocabulary("piece_bpe_32k.model")


def test_splitting_text_preserves_tokens(model):
    encoder = PieceEncoder(Path(model.file).read_bytes(), batch_bytes=16)
    assert encoder.cuts_texts
    fragments = [*FRAGMENTS, "▁", "<s>", "</s>", *[" ", "a b", "1 2"] * 9]

    @given(st.lists(st.lists(st.sampled_from(fragments)).map("".join)))
    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    def check(texts):
        expected = list(map(model.ids, texts))
        batch = pa.array(["x", *texts])[1:]
        assert list(map(as_ids, encoder.encode(batch).to_pylist())) == expected
        assert encoder.lengths(batch).tolist() == list(map(len, expected))

    check()


def test_multiword_token_disables_text_splitting(model):
    # Replace an existing token with a synthetic multiword token of the same byte length.
    patched_proto = (
        Path(model.file)
        .read_bytes()
        .replace("▁government".encode(), "▁with▁the".encode())
    )
    encoder = PieceEncoder(patched_proto, batch_bytes=16)
    text = "with the wind, with the tide"
    expected = SentencePieceProcessor(model_proto=patched_proto).encode(text)
    assert not encoder.cuts_texts
    assert (
        as_ids(encoder.encode(pa.array([text]))[0].as_py())
        == expected
        != model.ids(text)
    )


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), []], ids=["odd rows", "no rows"]
)
def test_token_counts(spark, model, rows):
    counts_df = count_tokens(documents(spark, rows), model.file, batch_bytes=20_000)
    expected = [(doc_id, len(model.ids(text))) for doc_id, text in rows]
    assert_same_rows(values(counts_df.drop("n_bytes")), expected)


def test_token_store(spark, home, model):
    store = TokenStore(home / "tokens").write(
        documents(spark, make_edge_case_rows()), model.file, end_id=2
    )
    expected = [
        (doc_id, ids_to_bytes([*model.ids(text), 2]))
        for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(values(store.documents().select("doc_id", "ids")), expected)


def test_chunking_for_packing_preserves_tokens(spark, model):
    chunks_df = split_into_pieces(
        documents(spark, [(1, generate_prose(300))]), model.file, end_id=2, capacity=64
    )
    ids = b"".join(row.ids for row in chunks_df.orderBy("piece").collect())
    assert as_ids(ids) == [*model.ids(generate_prose(300)), 2]

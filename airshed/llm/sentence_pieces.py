"""SentencePiece tokenization in batches of roughly equal byte size."""

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from airshed.llm.batches import (
    BATCH_BYTES,
    balanced_spans,
    join_bytes,
    sizes_to_offsets,
    split_bytes,
)
from airshed.llm.words import ID_TYPE

_LONE_SPACE = re.compile(r"(?<=\w) (?=\w)")
# SentencePiece represents a space as ▁.
_CROSS_WORD_PATTERN = re.compile("[^▁]▁")
_PROBE_TEXT = "One of the 12 cafés in town"


class PieceEncoder:
    """Encodes texts with a serialized SentencePiece ``model``, without BOS or EOS tokens.

    Long texts are chunked at single spaces between words. The space is dropped because the model
    prepends one to every chunk. Chunking is disabled for models that don't add this prefix or
    whose pieces span word boundaries.
    """

    def __init__(self, model: bytes, batch_bytes: int = BATCH_BYTES) -> None:
        self._model = SentencePieceProcessor(model_proto=model, num_threads=1)
        self._batch_bytes = batch_bytes
        pieces = map(self._model.id_to_piece, range(len(self._model)))
        text_ids, *word_ids = self._model.encode([_PROBE_TEXT, *_PROBE_TEXT.split()])
        self.cuts_texts = text_ids == list(chain(*word_ids)) and not any(
            map(_CROSS_WORD_PATTERN.search, pieces)
        )

    def encode(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """Return the token ids of each text."""
        chunks = self._parts(texts)
        ids = [
            split_bytes(
                batch.values.to_numpy().astype(ID_TYPE), batch.offsets.to_numpy()
            )
            for batch in self._batches(chunks.values)
        ]
        ids = pa.chunked_array(ids, pa.large_binary()).combine_chunks()
        return join_bytes(ids, chunks.offsets.to_numpy())

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text, keeping only one batch of ids in memory."""
        chunks = self._parts(texts)
        chunk_lengths = [
            batch.value_lengths() for batch in self._batches(chunks.values)
        ]
        token_offsets = sizes_to_offsets(
            pa.chunked_array(chunk_lengths, pa.int64()).to_numpy()
        )
        return np.diff(token_offsets[chunks.offsets.to_numpy()])

    def _parts(self, texts: pa.Array) -> pa.LargeListArray:
        chunks = (list(self._split(text.as_py())) for text in texts)
        return pa.array(chunks, pa.large_list(pa.large_string()))

    def _split(self, text: str) -> Iterator[str]:
        start = 0
        while self.cuts_texts and (
            boundary := _LONE_SPACE.search(text, start + self._batch_bytes // 8)
        ):
            yield text[start : boundary.start()]
            start = boundary.end()
        yield text[start:]

    def _batches(self, chunks: pa.Array) -> Iterator[pa.LargeListArray]:
        for start, end in balanced_spans(
            pc.binary_length(chunks).to_numpy(), self._batch_bytes
        ):
            ids = self._model.encode(chunks[start:end].to_pylist())
            yield pa.array(ids, pa.large_list(pa.uint32()))

"""Word-by-word tokenization with a cache, so that repeated words cost only a lookup.

Throughout the package, token ids are packed into binary values as little-endian uint32.
"""

import re
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airshed.llm.batches import (
    BATCH_BYTES,
    balanced_spans,
    flatten_bytes,
    join_bytes,
    sizes_to_offsets,
    split_bytes,
)

ID_TYPE = "<u4"
ID_BYTES = 4

# Per-worker cache limits on entry count and word length. A full cache takes about 100 MB.
KNOWN_WORDS = 650_000
MAX_CACHED_WORD_BYTES = 40

_BLANK, _VISIBLE, _LETTER, _STOP = 1, 2, 4, 8
# Leading bytes of all non-ASCII whitespace and of special tokens. Whitespace before these may be
# tokenized as a unit, so it must not be split.
_NON_WORD_BYTES = b"\xc2\xe1\xe2\xe3<["
_BYTES_BY_CLASS = {
    _BLANK: string.whitespace.encode(),
    _VISIBLE: bytes(byte for byte in range(0x21, 0x100) if byte not in _NON_WORD_BYTES),
    _LETTER: string.ascii_letters.encode(),
    _STOP: b".,;:!?",
}
_BYTE_CLASS_TABLE = bytes(
    sum(flag for flag in _BYTES_BY_CLASS if byte in _BYTES_BY_CLASS[flag])
    for byte in range(256)
)
_WORD_BOUNDARY = re.compile(
    b"[%s][%s]"
    % (re.escape(_BYTES_BY_CLASS[_BLANK]), re.escape(_BYTES_BY_CLASS[_VISIBLE]))
)

# Covers every type of word boundary, to detect tokenizers that use context across them.
_PROBE_TEXT = "It's one,  two \n\nthree.\tCafé! 12 345; in the e.g. x.com... of the end?\r\nYes: a "


def cut_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` losslessly, returning the words and the index of each text's first word.

    Splits occur before the last whitespace character preceding a visible character, after that
    whitespace unless it is a space, and between a Latin letter and punctuation such as a comma.
    """
    data, offsets = flatten_bytes(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[offsets] = True
    is_separator = (
        (byte_classes[:-1] == _BLANK) & (byte_classes[1:] >= _VISIBLE) & ~is_start[1:-1]
    )
    is_letter = byte_classes == _VISIBLE + _LETTER
    # In UTF-8, 0xC3 is the leading byte of the accented Latin letters and the signs × and ÷.
    is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    is_start[:-2] |= is_separator
    is_start[1:-1] |= is_separator & (data[:-1] != ord(" ")) | is_letter[:-1] & (
        byte_classes[1:] >= _STOP
    )
    word_offsets = np.flatnonzero(is_start)
    return split_bytes(data, word_offsets), np.searchsorted(word_offsets, offsets)


def split_long_texts(texts: pa.Array, size: int) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` at the first word boundary after every ``size`` bytes.

    Return the chunks and the index of each text's first chunk.
    """
    data, offsets = flatten_bytes(texts)
    split_points = []
    for index in np.flatnonzero(np.diff(offsets) > size):
        start, end = offsets[index : index + 2].tolist()
        while boundary := _WORD_BOUNDARY.search(data.data, start + size, end):
            split_points.append(start := boundary.start())
    chunk_offsets = np.union1d(offsets, np.array(split_points, np.int64))
    return split_bytes(data, chunk_offsets), np.searchsorted(chunk_offsets, offsets)


class WordEncoder:
    """Encodes texts using a per-word cache, calling ``encode`` only on cache misses.

    The result matches encoding the full text for tokenizers that split on whitespace and
    punctuation before merging. Other tokenizers are detected with a probe text that includes
    ``special_token_probe``, and receive their texts unsplit.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], pa.Array],
        special_token_probe: str = "",
        batch_bytes: int = BATCH_BYTES,
    ) -> None:
        self._encode = encode
        self._batch_bytes = batch_bytes
        self._known: dict[bytes, bytes] = {}
        words = (
            cut_words(pa.array([_PROBE_TEXT + special_token_probe]))[0]
            .cast(pa.large_string())
            .to_pylist()
        )
        text_ids, *word_ids = encode(
            [_PROBE_TEXT + special_token_probe, *words]
        ).to_pylist()
        self.cuts_texts = text_ids == b"".join(word_ids)

    def encode(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """Return the token ids of each text."""
        chunks, text_offsets = self._parts(texts)
        ids = [
            join_bytes(encoded_words.take(indices), offsets)
            for encoded_words, indices, offsets in self._batches(chunks)
        ]
        return join_bytes(
            pa.chunked_array(ids, pa.large_binary()).combine_chunks(), text_offsets
        )

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text without materializing its token ids."""
        chunks, text_offsets = self._parts(texts)
        sizes = [np.zeros(0, np.int64)]
        for encoded_words, indices, offsets in self._batches(chunks):
            sizes.append(
                np.diff(
                    sizes_to_offsets(
                        pc.binary_length(encoded_words).take(indices).to_numpy()
                    )[offsets]
                )
            )
        return (
            np.diff(sizes_to_offsets(np.concatenate(sizes))[text_offsets]) // ID_BYTES
        )

    def _parts(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return (
            split_long_texts(texts, self._batch_bytes // 8)
            if self.cuts_texts
            else _as_single_chunks(texts)
        )

    def _batches(
        self, parts: pa.Array
    ) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray]]:
        """Yield (token ids of distinct words, dictionary indices, chunk offsets) for each batch."""
        for start, end in balanced_spans(
            pc.binary_length(parts).to_numpy(), self._batch_bytes
        ):
            words, offsets = (cut_words if self.cuts_texts else _as_single_chunks)(
                parts[start:end]
            )
            words = words.dictionary_encode()
            yield self._look_up(words.dictionary), words.indices, offsets

    def _look_up(self, distinct_words: pa.Array) -> pa.LargeBinaryArray:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._known.get, words))
        if cache_misses := [
            index for index, word_ids in enumerate(ids) if word_ids is None
        ]:
            # Evict the newest entries first, since frequent words tend to be cached early.
            for _ in range(
                min(
                    len(self._known), len(self._known) + len(cache_misses) - KNOWN_WORDS
                )
            ):
                self._known.popitem()
            encoded = self._encode([words[index].decode() for index in cache_misses])
            for index, word_ids in zip(
                cache_misses, encoded.to_numpy(zero_copy_only=False)
            ):
                ids[index] = word_ids
                if len(words[index]) <= MAX_CACHED_WORD_BYTES:
                    self._known[words[index]] = word_ids
        return pa.array(ids, pa.large_binary())


def append_end_id(ids: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each text, returning the flattened ids and the per-text offsets."""
    flat_ids, offsets = flatten_bytes(ids, ID_TYPE)
    return np.insert(flat_ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def _as_single_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return texts.cast(pa.large_binary()), np.arange(len(texts) + 1)

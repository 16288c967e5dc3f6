"""Byte-level BPE implemented in SQL and run on an embedded DuckDB inside each task."""

import sys
from collections.abc import Iterator
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from airshed.llm.batches import (
    WorkerSingleton,
    balanced_spans,
    rebatch_by_bytes,
    flatten_bytes,
    join_bytes,
    sizes_to_offsets,
    concat_ranges,
    split_bytes,
)
from airshed.llm.frames import document_id, select_id_and_text
from airshed.llm.vocabularies import SPLIT_PATTERN, read_ranks
from airshed.llm.words import ID_TYPE, WordEncoder

# Target number of token rows per query, which bounds DuckDB's memory usage.
QUERY_ROWS = 1 << 18
# Words longer than this many bytes merge all occurrences of their best pair in one step.
LONG_WORD_THRESHOLD = 64

# Each word has one row per token, with its position, right neighbour and the rank of their merge.
# Each step merges the word's leftmost lowest-rank pair: the left token's row is dropped, the right
# one becomes the merged token, and later positions shift down. A word with no mergeable pair has
# reached its fixpoint and is emitted once more, marked as done.
MERGE_LEFTMOST_PAIR_SQL = """
WITH RECURSIVE tokens(word, position, token, neighbour, rank, done) AS (
    SELECT word, position, token, neighbour, rank, false
    FROM letters LEFT JOIN merges USING (token, neighbour)
    UNION ALL
    SELECT word, position, token, neighbour, merges.rank, done
    FROM (
        SELECT
            word,
            CASE WHEN position > place THEN position - 1 ELSE position END AS position,
            CASE WHEN position = place + 1 THEN merged ELSE token END AS token,
            CASE WHEN position = place - 1 THEN merged ELSE neighbour END AS neighbour,
            place IS NULL AS done
        FROM tokens JOIN (
            SELECT word, (best >> 32)::INTEGER AS merged, (best & 2147483647)::INTEGER AS place
            FROM (
                SELECT word, min((rank::BIGINT << 32) + position) AS best
                FROM tokens WHERE NOT done GROUP BY word
            )
        ) USING (word)
        WHERE tokens.position IS DISTINCT FROM place
    ) LEFT JOIN merges USING (token, neighbour)
)
SELECT word, position, token FROM tokens WHERE done
"""

# One merge per step would be quadratic for a word such as a megabyte of one letter. In a trained
# vocabulary a merge only creates pairs of higher rank, so the other occurrences of the leftmost pair
# would be merged next anyway. This query merges them in the same step; where occurrences overlap,
# it merges every other one, starting from the left.
MERGE_REPEATED_PAIR_SQL = """
WITH RECURSIVE tokens(word, position, token, rank, done) AS (
    SELECT word, position, token, rank, false
    FROM letters LEFT JOIN merges USING (token, neighbour)
    UNION ALL (
        WITH compared AS (
            SELECT tokens.*, best, max(CASE WHEN rank = best THEN -1 ELSE position END) OVER (
                PARTITION BY word ORDER BY position ROWS UNBOUNDED PRECEDING
            ) AS before_run
            FROM tokens JOIN (
                SELECT word, min(rank) AS best FROM tokens WHERE NOT done GROUP BY word
            ) USING (word)
        ), contracted AS (
            SELECT
                word, position, best IS NULL AS done, (position - before_run) % 2 = 1 AS merging,
                CASE WHEN merging THEN best ELSE token END AS token
            FROM compared
            QUALIFY NOT lag(merging, 1, false) OVER (PARTITION BY word ORDER BY position)
        ), paired AS (
            SELECT
                word, (row_number() OVER along - 1)::INTEGER AS position, token, done,
                lead(token) OVER along AS neighbour
            FROM contracted WINDOW along AS (PARTITION BY word ORDER BY contracted.position)
        )
        SELECT word, position, token, rank, done
        FROM paired LEFT JOIN merges USING (token, neighbour)
    )
)
SELECT word, position, token FROM tokens WHERE done
"""

# Two tokens can merge if their concatenation is also a token. `spelling` holds hex-encoded bytes.
CREATE_MERGE_TABLE_SQL = """
CREATE TABLE merges AS
SELECT head.token, tail.token AS neighbour, cuts.token AS rank
FROM (SELECT *, unnest(range(2, length(spelling), 2)) AS cut FROM vocabulary) AS cuts
JOIN vocabulary AS head ON head.spelling = cuts.spelling[:cut]
JOIN vocabulary AS tail ON tail.spelling = cuts.spelling[cut + 1:]
"""

DECODE_SQL = """
SELECT unhex(string_agg(spelling, '' ORDER BY position)) AS bytes, count(*) AS tokens
FROM ids JOIN vocabulary USING (token) GROUP BY part ORDER BY part
"""


class PreTokenizer:
    """Splits text into words with a regex, matching tiktoken's behaviour.

    The ``regex`` module may support a newer Unicode version and treat code points as letters that
    tiktoken considers unassigned. During matching, these are replaced with a permanently
    unassigned code point.
    """

    def __init__(self, pattern: str) -> None:
        self._pattern = regex.compile(pattern)
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4").tobytes()
        assigned = regex.sub(
            r"[\p{Cn}\p{Co}]+", "", code_points.decode("utf-32-le", "ignore")
        )
        ranks = {bytes([byte]): byte for byte in range(256)}
        unassigned_filter = tiktoken.Encoding(
            "", pat_str=r"\p{Cn}", mergeable_ranks=ranks, special_tokens={}
        )
        self._too_new = frozenset(
            unassigned_filter.decode(unassigned_filter.encode_ordinary(assigned))
        )
        self._stand_ins = dict.fromkeys(map(ord, self._too_new), "\uffff")

    def words(self, text: str) -> list[str]:
        """Return the pattern's matches in ``text``, from left to right."""
        if self._too_new.isdisjoint(text):
            return self._pattern.findall(text)
        matches = self._pattern.finditer(text.translate(self._stand_ins))
        return [text[match.start() : match.end()] for match in matches]


class BpeCodec:
    """A per-worker BPE codec backed by in-memory vocabulary and merge tables."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self._ranks = ranks
        self._splitter = PreTokenizer(pattern)
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._joinable = np.zeros((256, 256), bool)
        for pair in {pair for token in ranks for pair in zip(token, token[1:])}:
            self._joinable[pair] = True
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        tokens = pa.array(ranks.values(), pa.int32())
        vocabulary = pa.table(
            {"token": tokens, "spelling": [token.hex() for token in ranks]}
        )
        self._database.from_arrow(vocabulary).create("vocabulary")
        self._database.execute(CREATE_MERGE_TABLE_SQL)
        # Recursive CTEs have no cardinality estimates, so keep joins as written: smaller side last.
        self._database.execute(
            "SET disabled_optimizers = 'join_order, build_side_probe_side'"
        )
        self.encode = WordEncoder(self._encode_each).encode

    def decode(self, ids: pa.Array) -> pa.LargeBinaryArray:
        """Decode each sequence of token ids to bytes."""
        tokens, offsets = flatten_bytes(ids, ID_TYPE)
        part_offsets = np.union1d(offsets, np.arange(0, len(tokens), QUERY_ROWS))
        decoded_chunks = []
        for start, end in balanced_spans(np.diff(part_offsets), QUERY_ROWS):
            rows = _build_token_rows("part", part_offsets[start : end + 1])
            result = self._run(
                DECODE_SQL,
                "ids",
                rows | {"token": tokens[part_offsets[start] : part_offsets[end]]},
            )
            if (
                result["tokens"].to_numpy().sum()
                != part_offsets[end] - part_offsets[start]
            ):
                raise ValueError("Some ids aren't in the vocabulary.")
            decoded_chunks += result["bytes"].cast(pa.large_binary()).chunks
        parts = pa.chunked_array(decoded_chunks, pa.large_binary()).combine_chunks()
        return join_bytes(parts, np.searchsorted(part_offsets, offsets))

    def _encode_each(self, passages: list[str]) -> pa.Array:
        matches = list(map(self._splitter.words, passages))
        words = pa.array(
            chain.from_iterable(matches), pa.large_binary()
        ).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return join_bytes(
            ids, sizes_to_offsets(np.fromiter(map(len, matches), np.int64))
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in parts, splitting between bytes that are not adjacent in any token."""
        data, offsets = flatten_bytes(words)
        part_offsets = np.union1d(
            offsets, 1 + np.flatnonzero(~self._joinable[data[:-1], data[1:]])
        )
        parts = split_bytes(data, part_offsets)
        is_long = np.diff(part_offsets) > LONG_WORD_THRESHOLD
        merged = [
            *self._contract(parts.filter(~is_long), MERGE_LEFTMOST_PAIR_SQL),
            *self._contract(parts.filter(is_long), MERGE_REPEATED_PAIR_SQL),
        ]
        inverse_order = np.argsort(np.argsort(is_long, kind="stable"), kind="stable")
        ids = (
            pa.chunked_array(merged, pa.large_binary())
            .combine_chunks()
            .take(inverse_order)
        )
        ids = join_bytes(ids, np.searchsorted(part_offsets, offsets))

        # A word in the vocabulary encodes to a single token, even if no merge sequence produces it.
        word_token_ids = [
            self._ranks.get(word, -1) for word in words.to_numpy(zero_copy_only=False)
        ]
        word_token_ids = np.array(word_token_ids, np.int32)
        return pc.if_else(
            word_token_ids >= 0,
            split_bytes(word_token_ids, np.arange(len(word_token_ids) + 1)),
            ids,
        )

    def _contract(self, words: pa.Array, query: str) -> Iterator[pa.Array]:
        for start, end in balanced_spans(
            pc.binary_length(words).to_numpy(), QUERY_ROWS
        ):
            data, offsets = flatten_bytes(words[start:end])
            tokens = self._byte_tokens[data]
            neighbours = np.roll(tokens, -1)
            neighbours[offsets[1:] - 1] = -1
            rows = _build_token_rows("word", offsets) | {
                "token": tokens,
                "neighbour": neighbours,
            }
            result = self._run(f"{query} ORDER BY word, position", "letters", rows)
            sizes = np.bincount(result["word"].to_numpy())
            yield split_bytes(
                result["token"].to_numpy().astype(ID_TYPE), sizes_to_offsets(sizes)
            )

    def _run(self, query: str, name: str, columns: dict[str, np.ndarray]) -> pa.Table:
        self._database.register(name, pa.table(columns))
        return self._database.sql(query).to_arrow_table()


def _build_token_rows(group_column: str, offsets: np.ndarray) -> dict[str, np.ndarray]:
    sizes = np.diff(offsets)
    group_ids = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    return {
        group_column: group_ids,
        "position": concat_ranges(np.zeros_like(sizes), sizes).astype(np.int32),
    }


def encode_texts(
    docs: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN, decode: bool = False
) -> DataFrame:
    """Return each document's ``doc_id`` and ``ids``, matching tiktoken without special tokens.

    Each match of ``pattern`` is a word, and a task encodes each distinct word once. No shuffle is
    needed. If ``decode`` is set, the same task also decodes the ids into ``decoded`` bytes.

    Returns one row per input row, even for null or duplicate document ids. Null or empty text
    produces no token ids. Texts and words are never truncated. Other columns are ignored.
    """
    codec = WorkerSingleton(
        docs.sparkSession, BpeCodec, read_ranks(ranks_file), pattern
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            ids = codec.get().encode(batch["text"]).cast(pa.binary())
            decoded = (
                {"decoded": codec.get().decode(ids).cast(pa.binary())} if decode else {}
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids} | decoded)

    return select_id_and_text(docs).mapInArrow(
        encode_batches, "doc_id BIGINT, ids BINARY" + decode * ", decoded BINARY"
    )


def decode_ids(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Decode each row's ``ids``, returning its ``doc_id`` and ``decoded`` bytes.

    The bytes may end mid-character. Null or empty ids decode to empty bytes. An out-of-vocabulary
    id fails the job. Other columns are ignored.
    """
    codec = WorkerSingleton(encoded.sparkSession, BpeCodec, read_ranks(ranks_file))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "ids"):
            decoded = codec.get().decode(batch["ids"]).cast(pa.binary())
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    ids = encoded.select(document_id(), coalesce("ids", lit(b"")).alias("ids"))
    return ids.mapInArrow(decode_batches, "doc_id BIGINT, decoded BINARY")

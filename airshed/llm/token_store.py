"""Self-indexed storage for a tokenized corpus: the same files store and index the token ids."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from airshed.llm.batches import rebatch_by_bytes, sizes_to_offsets, split_bytes
from airshed.llm.frames import range_partition, select_id_and_text
from airshed.llm.sharding import prefix_sums
from airshed.llm.vocabularies import broadcast_encoder
from airshed.llm.wavelet import BitPlane, WaveletMatrix
from airshed.llm.words import ID_TYPE, append_end_id
from airshed.sources.files import Folder

SHARD_TOKENS = 1 << 22

SHARD_SCHEMA = (
    "shard BIGINT, n_tokens BIGINT, doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>, "
    "planes ARRAY<BINARY>"
)
MANIFEST_SCHEMA = "shard BIGINT, shard_start BIGINT, shard_end BIGINT"

_ACCESS_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class _Shard:
    """A task's in-memory view of one shard file. ``offsets`` holds the document boundaries."""

    number: int
    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def of(cls, row: pa.StructScalar) -> "_Shard":
        offsets = sizes_to_offsets(row["lengths"].values.to_numpy())
        planes = [BitPlane(plane.as_buffer()) for plane in row["planes"].values]
        matrix = WaveletMatrix(planes, int(offsets[-1]))
        return cls(row["shard"].as_py(), row["doc_ids"].values, offsets, matrix)

    def row(self) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "shard": [self.number],
                "n_tokens": [self.matrix.size],
                "doc_ids": pa.ListArray.from_arrays(
                    [0, len(self.doc_ids)], self.doc_ids
                ),
                "lengths": [np.diff(self.offsets)],
                "planes": [[plane.packed.tobytes() for plane in self.matrix.planes]],
            }
        )


@dataclass(frozen=True)
class TokenStore:
    """Stores token ids in ascending ``doc_id`` order, as one wavelet matrix per shard.

    Each shard is a single-row, Zstandard-compressed Parquet file (see ``SHARD_SCHEMA``), and
    documents never span shards. Spark commits the files, so task retries leave no partial output.
    The manifest is written last and records each shard's token range in the corpus.
    """

    folder: Folder

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> "TokenStore":
        """Tokenize ``docs`` into a new store, appending ``end_id`` to each document.

        Null or empty text is stored as just ``end_id``. A shard is closed after the document that
        brings it to ``shard_tokens``, regardless of that document's length. Rows with duplicate ids
        are all stored, ordered by text hash, and null ids sort last. Other columns are ignored, and
        empty input produces an empty store.
        """
        encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoded_batches = (
                (
                    batch["doc_id"],
                    *append_end_id(encoder.get().encode(batch["text"]), end_id),
                )
                for batch in rebatch_by_bytes(batches, "text")
            )
            shard_ids = count(TaskContext.get().partitionId() << 32)
            for shard_id, chunks in zip(
                shard_ids, _fill_shards(encoded_batches, shard_tokens)
            ):
                doc_ids, token_ids, lengths = zip(*chunks)
                offsets = sizes_to_offsets(np.concatenate(lengths))
                matrix = WaveletMatrix.of(np.concatenate(token_ids))
                yield _Shard(shard_id, pa.concat_arrays(doc_ids), offsets, matrix).row()

        order_by = asc_nulls_last("doc_id"), "text_hash"
        hashed_df = select_id_and_text(docs).withColumn("text_hash", xxhash64("text"))
        sorted_df = range_partition(hashed_df, *order_by).sortWithinPartitions(
            *order_by
        )
        writer = sorted_df.mapInArrow(build_shards, SHARD_SCHEMA).write.option(
            "maxRecordsPerFile", 1
        )
        writer.option("parquet.enable.dictionary", False).parquet(
            (self.folder / "shards").path, compression="zstd"
        )

        cumulative_df, _ = prefix_sums(
            self._shards().selectExpr("shard", "n_tokens AS size"), ["shard"]
        )
        manifest_df = cumulative_df.selectExpr(
            "shard", "before AS shard_start", "before + size AS shard_end"
        )
        manifest_df.write.parquet((self.folder / "manifest").path)
        return self

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, token ``ids``, ``shard`` and in-shard ``offset``."""

        def decode(shard: _Shard) -> Iterator[dict]:
            token_ids = split_bytes(
                shard.matrix.decode().astype(ID_TYPE), shard.offsets
            )
            yield dict(
                doc_id=shard.doc_ids,
                offset=shard.offsets[:-1],
                ids=token_ids.cast(pa.binary()),
            )

        return _map_shards(
            self._shards(), decode, "doc_id BIGINT, offset BIGINT, ids BINARY"
        )

    def with_start(self, df: DataFrame) -> DataFrame:
        """Replace ``shard`` and ``offset`` with ``start``, the global position in the corpus."""
        joined_df = df.join(self._manifest().drop("shard_end"), "shard")
        start = col("shard_start") + col("offset")
        return joined_df.withColumn("start", start).drop(
            "shard", "offset", "shard_start"
        )

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return the ``token`` at each corpus ``position`` in the range ``[start, end)``."""

        def read_tokens(shard: _Shard, shard_start: int) -> Iterator[dict]:
            stop = min(end - shard_start, shard.matrix.size)
            for offset in range(max(start - shard_start, 0), stop, _ACCESS_BATCH_SIZE):
                offsets = np.arange(offset, min(offset + _ACCESS_BATCH_SIZE, stop))
                yield dict(
                    position=shard_start + offsets, token=shard.matrix.access(offsets)
                )

        overlaps = (col("shard_start") < end) & (col("shard_end") > start)
        overlapping_df = self._manifest().filter(overlaps)
        # The shard range predicate is pushed down to the scan, which skips other files' bit planes.
        shard_filter = col("shard").between(
            *overlapping_df.agg(F.min("shard"), F.max("shard")).first()
        )
        shards_df = self._shards().filter(shard_filter).join(overlapping_df, "shard")
        tokens_df = _map_shards(
            shards_df, read_tokens, "position BIGINT, token BIGINT", "shard_start"
        )
        return tokens_df.drop("shard")

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token`` without decoding any shard."""
        unique_tokens = np.unique(np.array(tokens, np.int64))

        def count_in_shard(shard: _Shard) -> Iterator[dict]:
            counts = map(shard.matrix.count, unique_tokens.tolist())
            yield dict(token=unique_tokens, occurrences=np.fromiter(counts, np.int64))

        shard_counts_df = _map_shards(
            self._shards(), count_in_shard, "token BIGINT, occurrences BIGINT"
        )
        return shard_counts_df.groupBy("token").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return the ``doc_id`` and in-document ``position`` of every occurrence of ``token``."""

        def locate(shard: _Shard) -> Iterator[dict]:
            offsets = shard.matrix.locate(token)
            doc_indices = np.searchsorted(shard.offsets, offsets, "right") - 1
            yield dict(
                doc_id=shard.doc_ids.take(doc_indices),
                position=offsets - shard.offsets[doc_indices],
            )

        return _map_shards(
            self._shards(), locate, "doc_id BIGINT, position BIGINT"
        ).drop("shard")

    def _shards(self) -> DataFrame:
        return self.folder.spark.read.schema(SHARD_SCHEMA).parquet(
            (self.folder / "shards").path
        )

    def _manifest(self) -> DataFrame:
        return self.folder.spark.read.schema(MANIFEST_SCHEMA).parquet(
            (self.folder / "manifest").path
        )


def _fill_shards(
    encoded_batches: Iterator[tuple], shard_tokens: int
) -> Iterator[list[tuple]]:
    """Regroup (doc ids, tokens, offsets) batches into shards of (doc ids, tokens, lengths) chunks."""
    chunks, remaining_tokens = [], shard_tokens
    for doc_ids, token_ids, offsets in encoded_batches:
        start = 0
        while start < len(doc_ids):
            end = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_tokens)),
                len(doc_ids),
            )
            # Copy the doc ids, since a slice would keep the whole batch of texts in memory.
            chunk_doc_ids = doc_ids.take(np.arange(start, end))
            chunk_offsets = offsets[start : end + 1]
            chunks.append(
                (
                    chunk_doc_ids,
                    token_ids[chunk_offsets[0] : chunk_offsets[-1]],
                    np.diff(chunk_offsets),
                )
            )
            start = end
            remaining_tokens = remaining_tokens - (chunk_offsets[-1] - chunk_offsets[0])
            if remaining_tokens <= 0:
                yield chunks
                chunks, remaining_tokens = [], shard_tokens
    if chunks:
        yield chunks


def _map_shards(
    shards_df: DataFrame,
    func: Callable[..., Iterator[dict]],
    schema: str,
    *arg_columns: str,
) -> DataFrame:
    """Apply ``func`` to each shard, passing the values of ``arg_columns`` as extra arguments."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                for columns in func(
                    _Shard.of(row), *(row[name].as_py() for name in arg_columns)
                ):
                    result = pa.record_batch(columns)
                    yield result.append_column(
                        "shard", pa.repeat(row["shard"], len(result))
                    )

    return shards_df.mapInArrow(process_partition, f"{schema}, shard BIGINT")

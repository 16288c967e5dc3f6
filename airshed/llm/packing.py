"""Pack documents into training sequences, splitting only those longer than one sequence."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from airshed.llm.batches import (
    rebatch_by_bytes,
    sizes_to_offsets,
    concat_ranges,
    split_bytes,
)
from airshed.llm.bins import pack_best_fit_decreasing, improve_packing
from airshed.llm.frames import select_id_and_text, row_struct
from airshed.llm.vocabularies import broadcast_encoder
from airshed.llm.words import append_end_id
from airshed.sources.scratch import stored

SEQUENCE_TOKENS = 2048
# Target pieces per pool. Pools are packed independently to bound each task's runtime and memory.
POOL_PIECES = 32_768


def split_into_pieces(
    docs_df: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the token ``ids`` into numbered pieces.

    Each piece has a ``start`` and ``length``. A document of up to ``capacity`` tokens yields one
    piece. Longer documents, of any length, yield a first piece holding the remainder followed by
    full pieces. Null or empty text yields only ``end_id``. Rows with null or duplicate document IDs
    are kept, and other columns are ignored.
    """
    encoder = broadcast_encoder(docs_df.sparkSession, tokenizer_file)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            token_ids, doc_offsets = append_end_id(
                encoder.get().encode(batch["text"]), end_id
            )
            counts, remainders = np.divmod(
                np.diff(doc_offsets) + capacity - 1, capacity
            )
            doc_idx = np.arange(len(counts)).repeat(counts)
            piece_idx = concat_ranges(0 * counts, counts)
            piece_lengths = np.where(piece_idx == 0, remainders[doc_idx] + 1, capacity)
            piece_offsets = sizes_to_offsets(piece_lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_offsets[:-1] - doc_offsets[doc_idx],
                    "length": piece_lengths,
                    "ids": split_bytes(token_ids, piece_offsets).cast(pa.binary()),
                }
            )

    schema = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
    return select_id_and_text(docs_df).mapInArrow(tokenize_and_split, schema)


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, leaving no gaps between pieces.

    Pieces are hashed into pseudo-random pools, so each pool reflects the corpus's length
    distribution and no ID or source causes skew. Each pool is packed with best-fit decreasing, then
    improved by swaps between underfilled sequences (see :mod:`airshed.llm.bins`). Packing uses only
    the piece lengths.

    Every row, including duplicates, is assigned once and keeps its columns, except that existing
    ``sequence_id`` and ``offset`` columns are replaced. Empty input returns no rows. The job fails
    if a ``length`` is null or outside 1 to ``capacity``; :func:`split_into_pieces` never produces
    such lengths.
    """
    pieces_df = pieces_df.drop("sequence_id", "offset")
    indexed_df = stored(
        pieces_df.select(row_struct(), monotonically_increasing_id().alias("number"))
    )
    n_pools = max(-(-indexed_df.count() // pool_pieces), 1)

    def pack_pool(pool: pa.Table) -> pa.Table:
        # Input order is nondeterministic; sort so that task retries produce the same packing.
        pool = pool.sort_by("number")
        sizes = pool["length"].to_pylist()
        if not all(size and 0 < size <= capacity for size in sizes):
            raise ValueError(f"Every length must be from 1 to {capacity}.")
        sequence_ids, offsets = np.empty((2, len(sizes)), np.int64)
        bins = improve_packing(
            pack_best_fit_decreasing(sizes, capacity), sizes, capacity
        )
        for sequence_id, piece_indices in enumerate(
            bins, pool["pool"][0].as_py() << 32
        ):
            offset = 0
            for piece_idx in piece_indices:
                sequence_ids[piece_idx], offsets[piece_idx] = sequence_id, offset
                offset += sizes[piece_idx]
        return pa.table(
            {"number": pool["number"], "sequence_id": sequence_ids, "offset": offsets}
        )

    pooled_df = indexed_df.select(
        "number", "row.length", pmod(xxhash64("number"), n_pools).alias("pool")
    )
    schema = "number BIGINT, sequence_id BIGINT, offset BIGINT"
    # An explicit partition count stops AQE from coalescing these small but CPU-heavy partitions.
    assignments_df = (
        pooled_df.repartition(n_pools, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, schema)
    )
    # A left join lets Spark broadcast only the assignments, however well the pieces compress.
    return indexed_df.join(assignments_df, "number", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``ids``, with ``doc_ids`` and ``offsets`` for attention masking."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_pieces)
    return sequences_df.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )

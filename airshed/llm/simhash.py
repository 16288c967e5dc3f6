"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007)."""

from itertools import batched, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnull, struct, xxhash64
from xxhash import xxh64_intdigest

from airshed.llm.frames import document_id, row_struct, sanitize_text
from airshed.llm.pigeonhole import FINGERPRINT_BITS, find_spanning_edges
from airshed.operators.components import label_connected_components, relabel
from airshed.operators.skew import top_n_per_group
from airshed.sources.scratch import stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42

# The largest batch that can't overflow a 16-bit vote counter.
_VOTE_BATCH_SIZE = (1 << 16) - 1


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of ``text`` as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the word shingles. Words are
    split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a shingle counts.
    A text shorter than one shingle is treated as a single shingle; one with no words hashes to zero.
    """

    @arrow_udf("long")
    def simhash(batch: pa.Array) -> pa.Array:
        return pa.array(
            (_simhash(value.as_py(), shingle_words) for value in batch), pa.int64()
        )

    return simhash(text.cast("binary"))


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each document.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and each
    connected component is identified by its smallest ``doc_id``. Fingerprints are deduplicated
    before the search.

    The output has one row per input row, including duplicates. Null, empty and blank texts have
    fingerprint zero, which is matched like any other. Texts are never truncated. A component's id
    is null only if all of its documents have null ids. Other columns are ignored.
    """
    fingerprints_df = _compute_fingerprints(docs, shingle_words)
    labelled_df = _label_components(fingerprints_df, max_distance)
    component_ids_df = stored(
        _select_representatives(labelled_df).selectExpr(
            "label", "identity.doc_id AS component_id"
        )
    )
    components_df = stored(labelled_df.drop("identity").join(component_ids_df, "label"))
    return fingerprints_df.join(components_df, "fingerprint").select(
        "identity.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per :func:`near_duplicates` component, preserving all columns.

    The row with the smallest id is kept, with null ids sorted last. Ties are broken by text hash,
    and exact duplicates are reduced to one row.
    """
    representatives_df = stored(
        _select_representatives(
            _label_components(_compute_fingerprints(docs, shingle_words), max_distance)
        )
    )
    keyed_df = docs.select(_document_key(), row_struct())
    deduplicated_df = top_n_per_group(keyed_df, ["identity"], ["identity.doc_id"], 1)
    return deduplicated_df.join(representatives_df, "identity", "left_semi").select(
        "row.*"
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    bit_votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for hash_batch in batched(hashes, _VOTE_BATCH_SIZE):
        bits = np.unpackbits(np.array(hash_batch, np.uint64).view(np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
            hash_batch
        )
    return int(np.packbits(bit_votes > 0).view(np.int64)[0])


def _document_key() -> Column:
    """Build a key that ranks documents and distinguishes those with null or duplicate ids."""
    key = struct(isnull("doc_id"), document_id(), xxhash64(sanitize_text()))
    # Match the materialized type exactly so that joins on this key avoid a cast and extra shuffle.
    return key.cast("struct<unnamed: boolean, doc_id: long, hash: long>").alias(
        "identity"
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint_col = fingerprint(sanitize_text(), shingle_words).alias("fingerprint")
    return stored(docs.select(_document_key(), fingerprint_col))


def _label_components(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint with its smallest document key and component ``label``."""
    distinct_df = stored(
        fingerprints_df.groupBy("fingerprint").agg(F.min("identity").alias("identity"))
    )
    labels_df = label_connected_components(
        find_spanning_edges(distinct_df.select("fingerprint"), max_distance)
    )
    return stored(
        relabel(distinct_df.withColumn("label", col("fingerprint")), "label", labels_df)
    )


def _select_representatives(labelled_df: DataFrame) -> DataFrame:
    return labelled_df.groupBy("label").agg(F.min("identity").alias("identity"))

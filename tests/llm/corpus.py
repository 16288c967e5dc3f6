"""Helpers for building small test corpora. All text defined here is synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from airshed.llm.words import ID_TYPE

# Internal and output column names of the operators, which input columns may collide with.
CONFLICTING_COLUMNS = (
    "before cell counts digest fingerprint group identity ids kept label length lines locator "
    "new_text number offset part piece pool row shard size slot spans start verdict _metadata"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "It's they'RE  we'll\n\nsee ,  trailing  ",
    "Straße ÉCOLE İstanbul ΟΔΟΣ é ́x ×. ÷, é!",
    "漢字 かな。👩‍👩‍👧 \x00 \x1c\x1f a   b   　c \x85 ﻿",
    "a<|endoftext|>b <|startoftext|> <|endoftext|",
    "12345 6.78, 1e9; x=y?! ...",
]


def generate_prose(num_words, seed=0):
    """Generate sentences of random pseudo-words, one sentence per line."""
    rng = random.Random(seed)
    syllables = (
        "an ber ci do en fa gul hi ju ka lo mer né ost pra qui ru sta ti ven".split()
    )
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    separators = (".\n" if i % 12 == 11 else " " for i in range(num_words))
    return (
        "".join(word + sep for word, sep in zip(words, separators)).rstrip(".\n ") + "."
    )


def make_edge_case_rows():
    """Return (id, text) pairs with unusual and long texts, duplicate ids and rows, and null ids."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_prose(40_000), "a" * 30_000], -3))
    return [
        *rows,
        (50, generate_prose(20)),
        (50, generate_prose(20)),
        (50, "tie"),
        (None, generate_prose(30)),
        (None, None),
    ]


def documents(spark, rows, partitions=3):
    """Build an (id, text) DataFrame with ``n_chars``, a null ``lang`` and conflicting columns."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns["lang"] = pa.nulls(len(ids), pa.string())
    columns["n_chars"] = pa.array(
        [text and len(text) or None for text in texts], pa.int64()
    )
    columns |= {
        name: pa.array([name] * len(ids), pa.string()) for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def load_sample_rows(sample_dir):
    """Load the sample documents as (id, text) pairs."""
    sample = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return list(zip(sample["doc_id"], sample["text"]))


def ids_to_bytes(ids):
    return np.array(ids, ID_TYPE).tobytes()


def as_ids(data):
    return np.frombuffer(data, ID_TYPE).tolist()


def checksum(ids):
    return zlib.crc32(ids_to_bytes(ids))

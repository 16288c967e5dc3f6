"""Per-document token counts for token budgets and context limits."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length

from airshed.llm.batches import BATCH_BYTES
from airshed.llm.frames import select_id_and_text
from airshed.llm.vocabularies import broadcast_encoder


def count_tokens(
    docs: DataFrame, tokenizer_file: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return the ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens`` of each document.

    Runs in a single scan with no shuffle. An Arrow UDF chunks long texts at word boundaries that no
    token can span, encodes the chunks in batches of about ``batch_bytes`` and returns only the
    counts. No special tokens are added. As in the underlying libraries, a special token appearing
    in the text counts as one token with a JSON tokenizer and as plain text with a SentencePiece
    ``.model``.

    The output has one row per input row, including null or duplicate ids. Null or empty text has
    zero bytes and zero tokens, and texts are never truncated. Other columns are ignored.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file, batch_bytes)

    @arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(encoder.get().lengths(batch))

    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    return select_id_and_text(docs).select(
        "doc_id", n_bytes, token_count("text").alias("n_tokens")
    )

"""Named queries that run each operator on the full ``documents`` table in a data directory.

Queries return counts and digests instead of large token arrays and texts, so runs can be compared.
Vocabularies are loaded from ``tokenizer_dir``, which defaults to the path in ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, lower, lpad, sha2

from airshed.llm import byte_bpe, exact_dedup, packing, quality, sharding, simhash
from airshed.llm.frames import select_id_and_text
from airshed.llm.token_counts import count_tokens
from airshed.llm.token_store import TokenStore
from airshed.llm.vocabularies import resolve_vocabulary_path
from airshed.llm.words import ID_BYTES
from airshed.sources.scratch import create_scratch_folder, stored

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table ``<data_dir>/documents.parquet``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def token_store_contents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as wavelet matrices and return each document's offset, token count and checksum."""
    store = TokenStore(create_scratch_folder(spark, "token-store")).write(
        read_documents(spark, data_dir),
        resolve_vocabulary_path(WORD_TOKENIZER, tokenizer_dir),
        end_id=1,
    )
    stored_docs_df = store.documents().select(
        "shard", "offset", "doc_id", _n_tokens(), _ids_crc32()
    )
    return store.with_start(stored_docs_df).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text, returning digests of the token IDs and the decoded text."""
    ranks_file = resolve_vocabulary_path(BYTE_RANKS, tokenizer_dir)
    return byte_bpe.encode_texts(
        read_documents(spark, data_dir), ranks_file, decode=True
    ).select(
        "doc_id",
        _n_tokens(),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate cluster."""
    components_df = simhash.near_duplicates(read_documents(spark, data_dir))
    return components_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 40
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by size in bytes."""
    sizes_df = select_id_and_text(read_documents(spark, data_dir)).select(
        "doc_id",
        sharding.record_size().alias("size"),
        crc32("text").alias("text_crc32"),
    )
    return sharding.assign_shards(stored(sizes_df), n_shards, col("size")).selectExpr(
        "row.*", "'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its duplicate group, ignoring whitespace."""
    decisions_df = exact_dedup.deduplicate(
        select_id_and_text(read_documents(spark, data_dir))
    ).decisions()
    return decisions_df.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Return each document's byte and token counts, flagging those with more than ``limit`` tokens."""
    tokenizer_file = resolve_vocabulary_path(WORD_TOKENIZER, tokenizer_dir)
    counts_df = count_tokens(read_documents(spark, data_dir), tokenizer_file)
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, removed character count and quality filter result."""
    return quality.assess_quality(read_documents(spark, data_dir)).select(
        "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept", "lost_chars"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    tokenizer_file = resolve_vocabulary_path(BYTE_TOKENIZER, tokenizer_dir)
    pieces_df = packing.split_into_pieces(
        read_documents(spark, data_dir), tokenizer_file, end_id=0
    )
    return packing.pack_pieces(
        pieces_df.select("doc_id", "piece", "start", "length", _ids_crc32())
    )


def _n_tokens() -> Column:
    return expr(f"octet_length(ids) DIV {ID_BYTES}").alias("n_tokens")


def _ids_crc32() -> Column:
    return crc32("ids").alias("ids_crc32")

"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. Its output is written as Parquet under the shared
checkpoint folder and read back as the next stage's ``docs``. Every stage processes texts of any
length without truncation, treats null ids like any other id, and returns empty output for empty
input. All but the last preserve their input columns, regardless of column names or null values.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from airshed.llm import exact_dedup, packing, quality, queries, secret_scan, simhash
from airshed.llm.vocabularies import resolve_vocabulary_path
from airshed.session import build_session
from airshed.sources.scratch import create_scratch_folder, scratch_scope, stored


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that fail the quality rules.

    Null and empty texts are rejected. Duplicate rows pass or fail together and aren't deduplicated.
    """
    return quality.clean_documents(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace, including duplicate rows.

    Keeps the longest, breaking ties by lowest id (nulls last). Null and blank texts are all equal.
    """
    return exact_dedup.deduplicate(docs).kept()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with similar SimHash fingerprints, including duplicate rows.

    Keeps the lowest id per group (nulls last). Null and blank texts have a fingerprint of zero.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and other random-looking strings.

    Keeps all rows, including duplicates. Null, empty and secret-free texts are unchanged.
    """
    return secret_scan.mask_secrets(docs, resolve_vocabulary_path(queries.BYTE_RANKS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into tokenized pieces and assign each to a sequence of at most 2048 tokens.

    A null or empty text yields only the EOS token. Duplicate rows are packed separately. Other
    input columns are dropped.
    """
    pieces = packing.split_into_pieces(
        docs, resolve_vocabulary_path(queries.BYTE_TOKENIZER), end_id=0
    )
    return packing.pack_pieces(pieces).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces.

    After a stage is written, its scratch tables and the previous stage's output are deleted.
    """
    docs = queries.read_documents(spark, sf_dir)
    previous_output = None
    for name, stage in STAGES:
        output = create_scratch_folder(spark, name)
        with scratch_scope(spark):
            docs = stored(stage(spark, docs, sf_dir), output / "rows")
        if previous_output:
            previous_output.remove()
        previous_output = output
    return docs


def main() -> None:
    """Run the pipeline as a Spark application."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.tables)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()

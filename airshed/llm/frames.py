"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    spark_partition_id,
    struct,
)

from airshed.functions.columns import ColumnOrName, as_column


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(as_column(text).cast("string")), lit(""))


def document_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the full sanitized ``text`` to avoid column conflicts."""
    return docs_df.select(document_id(), sanitize_text().alias("text"))


def row_struct() -> Column:
    """Nest all columns in a ``row`` struct to avoid name collisions with operator columns."""
    return struct("*").alias("row")


def range_partition(df: DataFrame, *sort_keys: ColumnOrName) -> DataFrame:
    """Range-partition ``df`` by ``sort_keys``, allowing equal keys to span partitions.

    The source partition ID acts as a tiebreaker, so a range boundary can fall within a skewed key.
    """
    with_origin_df = df.withColumn("origin", spark_partition_id())
    return with_origin_df.repartitionByRange(*sort_keys, "origin").drop("origin")


def replace_text(df: DataFrame) -> DataFrame:
    """Flatten the ``row`` struct, replacing its text with ``new_text`` where that is not null.

    If ``row`` has an ``n_chars`` field, it is updated to match the new text.
    """
    new_text = col("new_text")
    row = col("row").withField("text", coalesce(new_text, "row.text"))
    row_schema = df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        n_chars = length(new_text).cast(row_schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(n_chars, "row.n_chars"))
    return df.select(row.alias("row")).select("row.*")

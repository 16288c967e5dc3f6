"""Incremental exact deduplication using a stateful streaming query with only built-in operators."""

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_timestamp,
    explode,
    expr,
    getbit,
    isnull,
    length,
    lit,
    regexp_replace,
    sha2,
    shiftright,
    split_part,
    struct,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery

from airshed.llm.frames import document_id, row_struct, sanitize_text
from airshed.session import configured
from airshed.sources.files import Folder
from airshed.sources.scratch import create_scratch_folder, scratch_scope, stored
from airshed.sources.tables import Table, create_empty_df
from airshed.streaming.runner import DEFAULT_INTERVAL, TRIGGER_ONCE, start_writer

# Keep state on disk in RocksDB; all state stores on an executor share one bounded cache.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_LOCATOR_TYPE = "STRUCT<delivery: STRING, file: STRING, index: BIGINT>"
_KEYS_SCHEMA = "doc_id BIGINT, n_chars INT, digest BINARY"
_LEDGER_SCHEMA = f"{_KEYS_SCHEMA}, locator {_LOCATOR_TYPE}, first_id BIGINT, first {_LOCATOR_TYPE}, variant STRING, batch BIGINT"


def remove_whitespace(text: Column) -> Column:
    """Normalize text for comparison by removing ASCII whitespace."""
    return regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest as 32 raw bytes."""
    return unhex(sha2(content, 256))


@dataclass(frozen=True)
class ExactDedup:
    """A corpus stored under ``home`` that detects exact duplicates across all added documents.

    Documents are written to immutable Parquet files, so a file and row index locate their content.
    For each digest, streaming state permanently holds the ID and locator of the first-seen
    document. A later document with that digest is a duplicate candidate: both texts are fetched and
    compared in full. If they differ, the candidate is keyed by its full content, so a hash
    collision never merges distinct texts. Identical texts are deduplicated map-side, so a frequent
    text is shuffled only once per task.

    Among duplicates, the text with the most code points is kept, with ties broken by lowest ID
    (nulls last). Null, empty and blank texts are treated as equal. Exactly one copy of identical
    rows is kept. Texts are never truncated, other columns are preserved regardless of name, and
    empty input returns no rows.
    """

    home: Folder
    digest: Callable[[Column], Column] = sha256

    def add(self, docs_df: DataFrame) -> None:
        """Write documents to the stream's source directory."""
        n_chars = length(sanitize_text()).alias("n_chars")
        digest = self.digest(remove_whitespace(sanitize_text())).alias("digest")
        content_df = docs_df.select(document_id(), n_chars, digest, row_struct())
        content_df.write.parquet((self._content / uuid4().hex).path, compression="zstd")

    def start(
        self, interval: str = DEFAULT_INTERVAL, batch_bytes: int = 1 << 40
    ) -> StreamingQuery:
        """Start or resume the stream, reading up to roughly ``batch_bytes`` per micro-batch."""
        reader = self.home.spark.readStream.schema(_KEYS_SCHEMA).option(
            "maxBytesPerTrigger", batch_bytes
        )
        incoming_df = _with_locator(
            reader.parquet(self._content.create().path, recursiveFileLookup=True)
        )
        # Order by micro-batch timestamp first so later documents never overwrite a state entry.
        first_seen = F.min(
            struct("seen_at", isnull("doc_id"), "doc_id", "locator")
        ).alias("entry")
        state_df = (
            incoming_df.withColumn("seen_at", current_timestamp())
            .groupBy("digest")
            .agg(first_seen)
        )
        first_seen_df = state_df.selectExpr(
            "digest", "entry.doc_id AS first_id", "entry.locator AS first"
        )
        combined_df = incoming_df.unionByName(first_seen_df, allowMissingColumns=True)
        writer = combined_df.writeStream.outputMode("update").foreachBatch(self._record)
        with configured(self.home.spark, STATE_SETTINGS):
            return start_writer(writer, self.home / "checkpoint", interval)

    def decisions(self) -> DataFrame:
        """Return the deduplication result for each document processed so far.

        Columns include ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.
        ``keep_id`` can change if a longer duplicate arrives; ``first_id`` is the stable group ID.
        """
        return self._decisions().drop("locator")

    def kept(self) -> DataFrame:
        """Return the deduplicated documents with their original columns."""
        content_df = self.home.spark.read.parquet(
            self._content.path, recursiveFileLookup=True
        )
        kept_locators_df = self._decisions().filter("kept").select("locator")
        return _lookup_rows(_with_locator(content_df), kept_locators_df).select("row.*")

    @property
    def _content(self) -> Folder:
        return self.home / "content"

    @property
    def _ledger(self) -> Table:
        return Table(self.home / "ledger", _LEDGER_SCHEMA, ["batch"])

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Join a micro-batch's documents to their state entries and write them to the ledger.

        The write is idempotent: a replayed batch overwrites its own partition. All join inputs are
        materialized so Spark can split partitions skewed by a heavily duplicated text.
        """
        with scratch_scope(self.home.spark):
            batch_df = stored(batch_df)
            first_seen_df = batch_df.filter("first IS NOT NULL").select(
                "digest", "first_id", "first"
            )
            incoming_df = batch_df.filter("first IS NULL").drop("first_id", "first")
            matched_df = stored(incoming_df.join(first_seen_df, "digest"))
            collisions_df = self._collisions(matched_df.filter("locator != first"))
            ledger_df = matched_df.join(collisions_df, "locator", "left")
            self._ledger.replace_partitions(
                ledger_df.withColumn("batch", lit(batch_id))
            )

    def _collisions(self, candidates_df: DataFrame) -> DataFrame:
        """Return candidates whose normalized text (``variant``) differs from the first-seen text."""
        variants_df = self._fetch(candidates_df).select("digest", "variant").distinct()
        colliding_digests_df = stored(
            variants_df.groupBy("digest").count().filter("count > 1")
        )
        if colliding_digests_df.isEmpty():
            return create_empty_df(
                self.home.spark, f"locator {_LOCATOR_TYPE}, variant STRING"
            )

        affected_df = candidates_df.join(colliding_digests_df, "digest", "left_semi")
        # Force a sort-merge join: duplicates compress so well that file size could trigger an unsafe broadcast.
        fetched_df = stored(self._fetch(affected_df).drop("digest")).hint("merge")
        expected_df = fetched_df.toDF("first", "expected")
        comparison_df = affected_df.join(fetched_df, "locator").join(
            expected_df, "first"
        )
        mismatched_df = comparison_df.filter("variant != expected").select(
            "locator", "variant"
        )
        return stored(mismatched_df).hint("merge")

    def _fetch(self, candidates_df: DataFrame) -> DataFrame:
        """Read the locator, digest and normalized text of candidates and their first-seen documents."""
        locators_df = candidates_df.select(
            explode(array("locator", "first")).alias("locator")
        )
        delivery_dirs = locators_df.select("locator.delivery").distinct().collect()
        reader = self.home.spark.read.schema("digest BINARY, row STRUCT<text: STRING>")
        content_df = _with_locator(
            reader.parquet(*((self._content / name).path for name, in delivery_dirs))
        )
        normalized_text = remove_whitespace(sanitize_text("row.text")).alias("variant")
        return _lookup_rows(content_df, locators_df).select(
            "locator", "digest", normalized_text
        )

    def _decisions(self) -> DataFrame:
        ledger_df = self._ledger.read().withColumn("group", struct("first", "variant"))
        ranking_key = struct(-col("n_chars"), isnull("doc_id"), "doc_id", "locator")
        groups_df = ledger_df.groupBy("group").agg(
            F.min(ranking_key).alias("best"), count("*").alias("group_size")
        )
        groups_df = groups_df.selectExpr(
            "group", "group_size", "best.doc_id AS keep_id", "best.locator AS keeper"
        )
        is_kept = (col("locator") == col("keeper")).alias("kept")
        return ledger_df.join(stored(groups_df), "group").select(
            "doc_id", "keep_id", "group_size", is_kept, "digest", "first_id", "locator"
        )


def deduplicate(docs_df: DataFrame) -> ExactDedup:
    """Create a corpus in scratch storage and run its stream until ``docs_df`` is processed."""
    corpus = ExactDedup(create_scratch_folder(docs_df.sparkSession, "exact-dedup"))
    corpus.add(docs_df)
    corpus.start(TRIGGER_ONCE).awaitTermination()
    return corpus


def _with_locator(content_df: DataFrame) -> DataFrame:
    locator = struct(
        split_part("_metadata.file_path", lit("/"), lit(-2)).alias("delivery"),
        col("_metadata.file_name").alias("file"),
        col("_metadata.row_index").alias("index"),
    )
    return content_df.select("*", locator.alias("locator"))


def _lookup_rows(content_df: DataFrame, locators_df: DataFrame) -> DataFrame:
    """Return the rows of ``content_df`` whose locator appears in ``locators_df``.

    Locators are packed into bitmaps with one bit per row. These are usually small enough for Spark
    to broadcast, which avoids shuffling the texts.
    """
    row_index = col("locator.index")
    block_key = col("locator").withField("index", shiftright(row_index, 6))
    bitmaps_df = locators_df.groupBy(block_key.alias("block")).agg(
        expr("bit_or(shiftleft(1L, int(locator.index % 64))) AS mask")
    )
    join_condition = (block_key == col("block")) & (
        getbit("mask", (row_index % 64).cast("int")) == 1
    )
    return content_df.join(stored(bitmaps_df), join_condition, "left_semi")

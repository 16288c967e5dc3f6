"""Parquet sinks for streaming micro-batches.

Spark may replay a micro-batch after a failure, so each batch overwrites its own partition to keep
writes idempotent. Always read these tables through their ``read`` methods.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, unix_seconds

from airshed.functions.clock import Day, day_text, utc_date
from airshed.sources.files import Folder
from airshed.sources.tables import Table

Days = Sequence[Day | None] | None

# 15 minutes at the default trigger interval, which minimizes the number of folders per day.
COMPACTION_INTERVAL = 90

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FINISHED_MARKER_PREFIX = "_FINISHED_"


class MicroBatch(NamedTuple):
    """Identifies a micro-batch by its checkpointed query ID and batch number."""

    query: str
    number: int


def bind_to_checkpoint(folder: Folder, batch: MicroBatch) -> None:
    """Bind ``folder`` to a single checkpoint, since a new one would restart batch numbers at 0."""
    owner_ids = (folder / "_owner").names()
    if not owner_ids:
        (folder / "_owner").mark(batch.query)
    elif batch.query not in owner_ids:
        raise ValueError(f"{folder.path} was written under another checkpoint.")


@dataclass(frozen=True)
class TableVersions:
    """Numbered versions (generations) of a table, each superseding the previous one.

    Generations alternate between two folders. Two are enough because Spark only replays the last
    micro-batch, and files being read stay in place for one full generation.
    """

    folder: Folder
    schema: str
    partition_by: Sequence[str] = ()

    def __getitem__(self, number: int) -> Table:
        return Table(self.folder / str(number % 2), self.schema, self.partition_by)

    def begin(self, number: int, df: DataFrame) -> None:
        """Write a generation's initial rows and publish it to readers."""
        self[number].overwrite(df)
        self[number].folder.mark(f"{_FINISHED_MARKER_PREFIX}{number}")

    def latest(self) -> int:
        """Return the latest published generation number, or -1 (an empty generation) if none."""
        names = self[0].folder.names() + self[1].folder.names()
        markers = [name for name in names if name.startswith(_FINISHED_MARKER_PREFIX)]
        return max(
            (int(marker.removeprefix(_FINISHED_MARKER_PREFIX)) for marker in markers),
            default=-1,
        )


@dataclass(frozen=True)
class AppendTable:
    """An append-only table that supports multiple streaming and batch writers.

    Rows are partitioned by the UTC date of the ``dated_by`` column. Reading specific ``days`` lists
    only those partitions; a ``None`` entry selects rows with a null timestamp.

    A stream first writes micro-batches to its current generation under ``recent``. Every
    ``fold_every`` batches, that generation is compacted into a few sorted files per day under
    ``settled``, keeping only the latest row per ``key`` if one is set. Each row is thus written
    twice, the number of folders per day is bounded, and compacted files are never rewritten.
    """

    folder: Folder
    schema: str
    dated_by: str
    key: Sequence[str] = ()
    fold_every: int = COMPACTION_INTERVAL

    def write(self, df: DataFrame, batch: MicroBatch, many_days: bool = False) -> None:
        """Write one micro-batch.

        Most batches span a day or two and need no shuffle. For wider batches, set ``many_days`` to
        rebalance by date first; otherwise every task would write one file per day.
        """
        batch_df = self._dated(df.withColumn("batch", lit(batch.number)))
        batch_df = batch_df.hint("rebalance", "date") if many_days else batch_df
        recent = self._recent(batch.query)
        generation = batch.number // self.fold_every
        if (latest_generation := recent.latest()) >= generation:
            recent[latest_generation].replace_partitions(batch_df)
            return
        if latest_generation >= 0:
            previous_df = recent[latest_generation].read()
            self._settle(
                _get_latest_per_key(previous_df, self.key) if self.key else previous_df,
                batch.query,
                latest_generation,
            )
        recent.begin(generation, batch_df)

    def append(self, df: DataFrame) -> DataFrame:
        """Append rows from a batch job and return them as read back from storage."""
        writer_id = f"job-{uuid4().hex}"
        self._settle(df.withColumn("batch", lit(0).cast("bigint")), writer_id, 0)
        appended_df = self._settled.read().filter(col("writer") == writer_id)
        return appended_df.drop("batch", *self._settled.partition_by)

    def read(self, days: Days = None) -> DataFrame:
        """Read all rows, optionally restricted to ``days``."""
        return self.with_batches(days).drop("batch")

    def with_batches(self, days: Days = None) -> DataFrame:
        """Return the same rows as :meth:`read`, plus the ``batch`` number that wrote each row."""
        partition_dirs = (
            None if days is None else sorted(set(map(_date_partition_dir, days)))
        )
        query_ids = (self.folder / "recent").names()
        # Look up generations first so that one compacted concurrently is still read exactly once.
        latest_generations = {
            query_id: self._recent(query_id).latest() for query_id in query_ids
        }
        df = self._settled.read(partition_dirs)
        for query_id, generation in latest_generations.items():
            df = df.filter(
                (col("writer") != query_id) | (col("generation") < generation)
            )
        df = df.drop("writer", "generation")
        for query_id, generation in latest_generations.items():
            df = df.unionByName(self._recent(query_id)[generation].read(partition_dirs))
        return df.drop("date")

    def _dated(self, df: DataFrame) -> DataFrame:
        return df.withColumn("date", utc_date(unix_seconds(self.dated_by)))

    def _settle(self, df: DataFrame, writer_id: str, generation: int) -> None:
        partition_values = {"writer": lit(writer_id), "generation": lit(generation)}
        rebalanced_df = (
            self._dated(df).withColumns(partition_values).hint("rebalance", "date")
        )
        sorted_df = rebalanced_df.sortWithinPartitions(
            *self._settled.partition_by, self.dated_by
        )
        self._settled.replace_partitions(sorted_df)

    def _recent(self, query_id: str) -> TableVersions:
        schema = f"{self.schema}, date DATE, batch BIGINT"
        return TableVersions(
            self.folder / "recent" / query_id, schema, ("date", "batch")
        )

    @property
    def _settled(self) -> Table:
        schema = (
            f"{self.schema}, batch BIGINT, date DATE, writer STRING, generation BIGINT"
        )
        return Table(self.folder / "settled", schema, ("date", "writer", "generation"))


@dataclass(frozen=True)
class UpsertTable:
    """A single-stream table with one row per ``key``, where the key includes the time ``dated_by``.

    Each micro-batch writes only changed rows, and reads select the latest row per key. A key stops
    receiving updates once its time has passed, so the number of versions per key stays small.
    """

    folder: Folder
    schema: str
    key: Sequence[str]
    dated_by: str
    fold_every: int = COMPACTION_INTERVAL

    def write(self, updates_df: DataFrame, batch: MicroBatch) -> None:
        """Upsert the rows of one micro-batch."""
        bind_to_checkpoint(self.folder, batch)
        self._versions.write(updates_df, batch)

    def read(self, days: Days = None) -> DataFrame:
        """Return the latest row per key, optionally restricted to ``days``."""
        return _get_latest_per_key(self._versions.with_batches(days), self.key).drop(
            "batch"
        )

    @property
    def _versions(self) -> AppendTable:
        return AppendTable(
            self.folder, self.schema, self.dated_by, self.key, self.fold_every
        )


@dataclass(frozen=True)
class LatestStateTable:
    """A single-stream table with one row per ``key``, for keys that are updated indefinitely.

    Each micro-batch writes only changed rows, except that every ``fold_every`` batches a full
    snapshot starts a new generation. This keeps storage and read time from growing over time.
    """

    folder: Folder
    schema: str
    key: Sequence[str]
    fold_every: int = 30

    def write(self, updates_df: DataFrame, batch: MicroBatch) -> None:
        """Upsert the rows of one micro-batch."""
        bind_to_checkpoint(self.folder, batch)
        generation, batches_since_snapshot = divmod(batch.number, self.fold_every)
        batch_number = lit(batch.number)
        if batches_since_snapshot:
            self._generations[generation].replace_partitions(
                updates_df.withColumn("batch", batch_number)
            )
            return
        previous_df = self._generations[generation - 1].read()
        snapshot_df = _get_latest_per_key(
            previous_df.unionByName(updates_df.withColumn("batch", batch_number)),
            self.key,
        )
        self._generations.begin(
            generation, snapshot_df.withColumn("batch", batch_number)
        )

    def read(self) -> DataFrame:
        """Return the latest row per key."""
        return _get_latest_per_key(
            self._generations[self._generations.latest()].read(), self.key
        ).drop("batch")

    def before(self, batch: MicroBatch) -> DataFrame:
        """Return the table state just before ``batch``, even if the batch is being replayed."""
        generation = (batch.number - 1) // self.fold_every
        partition_dirs = [
            f"batch={number}"
            for number in range(generation * self.fold_every, batch.number)
        ]
        return _get_latest_per_key(
            self._generations[generation].read(partition_dirs), self.key
        ).drop("batch")

    @property
    def _generations(self) -> TableVersions:
        return TableVersions(self.folder, f"{self.schema}, batch BIGINT", ["batch"])


def _date_partition_dir(day: Day | None) -> str:
    return f"date={_NULL_PARTITION if day is None else day_text(day)}"


def _get_latest_per_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    latest_values = [
        max_by(name, "batch").alias(name)
        for name in df.columns
        if name not in key_columns
    ]
    return df.groupBy(*key_columns).agg(*latest_values).select(df.columns)

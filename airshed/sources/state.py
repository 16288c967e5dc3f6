"""Persistent batch job state: cursors, consumed inputs, lineage and data quality results."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, unix_date

from airshed import __version__, schemas
from airshed.functions.clock import day_text, parse_day
from airshed.sources.files import Folder
from airshed.sources.tables import Table

# The feature that every load produces, as recorded in the lineage table.
FEATURE_NAME = "aqi"
FEATURE_VERSION = "v1"

_STORED_VERDICT_SCHEMA = f"load_id BIGINT, date DATE, {schemas.VERDICT_SCHEMA}"
_REJECT_SCHEMA = "load_id BIGINT, file STRING, reason STRING, text STRING"


@dataclass(frozen=True)
class Cursor:
    """A high-water mark that only moves forward.

    Each position is stored as the name of an empty file, so a crash can't leave a partial value.
    """

    folder: Folder
    parse: Callable[[str], int] = int
    show: Callable[[int], str] = str

    def get(self) -> int | None:
        """Return the highest recorded position, or ``None`` before the first run."""
        names = [
            name for name in self.folder.names() if not name.startswith((".", "_"))
        ]
        return max(map(self.parse, names), default=None)

    def advance(self, position: int) -> None:
        """Record that ``position`` was reached."""
        self.folder.mark(self.show(position))


@dataclass(frozen=True)
class JobState:
    """The job state of one deployment, stored under ``folder``."""

    folder: Folder

    @property
    def fetch_cursor(self) -> Cursor:
        """The start time of the next fetch, in epoch seconds."""
        return Cursor(self.folder / "fetch_cursor")

    @property
    def date_cursor(self) -> Cursor:
        """The first epoch day that the warehouse hasn't processed."""
        return Cursor(self.folder / "date_cursor", parse_day, day_text)

    @property
    def load_cursor(self) -> Cursor:
        """The highest allocated load ID. Advance it to take over a lake written elsewhere."""
        return Cursor(self.folder / "load_cursor")

    def sync_cursor(self, target: str) -> Cursor:
        """Return the cursor for the first epoch day not synced to external warehouse ``target``."""
        target_hash = sha256(target.encode()).hexdigest()[:16]
        return Cursor(self.folder / "sync_cursor" / target_hash, parse_day, day_text)

    @property
    def lineage(self) -> Table:
        """The lineage table, with one audit row per load."""
        return Table(self.folder / "lineage", schemas.LINEAGE_SCHEMA)

    @property
    def verdicts(self) -> Table:
        """The result of each data quality rule, partitioned by suite and load."""
        return Table(
            self.folder / "verdicts", _STORED_VERDICT_SCHEMA, ("suite", "load_id")
        )

    @property
    def quarantine(self) -> Table:
        """The files and records rejected by each load, with their raw text."""
        return Table(self.folder / "quarantine", _REJECT_SCHEMA, ("load_id",))

    def new_load_id(self) -> int:
        """Allocate a strictly increasing load ID, no lower than the current epoch milliseconds."""
        load_id = max((self.load_cursor.get() or 0) + 1, time.time_ns() // 1_000_000)
        self.load_cursor.advance(load_id)
        return load_id

    def pending_loads(
        self, job: str, available_df: DataFrame
    ) -> Iterator[tuple[int, DataFrame]]:
        """Yield ``(load_id, inputs)`` pairs for the available inputs that ``job`` hasn't consumed.

        ``available_df`` has one row of non-null key columns per input. Inputs claimed by an
        interrupted load come first, under its original ID; the rest form one new load. A load's
        inputs are marked as consumed when the caller requests the next load.
        """
        schema = f"{available_df.schema.toNullable().toDDL()}, load_id BIGINT"
        key_columns = available_df.columns
        claimed = Table(self.folder / "inputs" / job / "claimed", schema, ("load_id",))
        consumed = Table(
            self.folder / "inputs" / job / "consumed", schema, ("load_id",)
        )

        def get_load_ids(table: Table) -> set[int]:
            name_parts = (name.partition("load_id=") for name in table.folder.names())
            return {int(load_id) for _, separator, load_id in name_parts if separator}

        interrupted_df = claimed.read(
            [
                f"load_id={pending_id}"
                for pending_id in get_load_ids(claimed) - get_load_ids(consumed)
            ]
        )
        new_inputs_df = available_df.join(
            interrupted_df.union(consumed.read()), key_columns, "left_anti"
        )
        new_inputs_df = new_inputs_df.withColumn("load_id", lit(self.new_load_id()))
        claimed.replace_partitions(new_inputs_df.hint("rebalance"))
        for load_id in sorted(get_load_ids(claimed) - get_load_ids(consumed)):
            inputs_df = claimed.read([f"load_id={load_id}"]).join(
                available_df, key_columns, "left_semi"
            )
            if not inputs_df.isEmpty():
                yield load_id, inputs_df.drop("load_id")
                consumed.replace_partitions(inputs_df)

    def days_of_load(self, load_id: int) -> list[int]:
        """Return the epoch days a load wrote to, using its quality results to avoid a lake scan."""
        results_df = self.verdicts.read().filter(col("load_id") == load_id)
        return sorted(
            {day for (day,) in results_df.select(unix_date("date")).dropna().collect()}
        )

    def progress(self, load_id: int) -> Folder:
        """Return the folder holding a marker file for each completed stage of a load."""
        return self.folder / "progress" / str(load_id)

    def record_load(
        self, load_id: int, *, source: str, destination: str, job: str, description: str
    ) -> None:
        """Append the load's lineage row unless a previous attempt already wrote it."""
        metadata = {
            "feature_name": FEATURE_NAME,
            "feature_version": FEATURE_VERSION,
            "source_name": source,
            "destination": destination,
            "job_name": job,
            "description": description,
            "code_uri": f"airshed-{__version__}/airshed/jobs/load.py",
        }
        lineage_df = self.folder.spark.range(1, numPartitions=1).select(
            lit(load_id).cast("bigint").alias("load_id"),
            *(lit(value).alias(name) for name, value in metadata.items()),
            current_timestamp().alias("executed_at"),
        )
        self.lineage.append_unseen(lineage_df, ["load_id"])

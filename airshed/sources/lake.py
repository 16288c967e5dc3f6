"""Data lake of grid readings, stored as Parquet and partitioned by UTC ``year=/month=/day=``.

Loads are append-only, so a reading may have multiple versions; the one with the highest
``load_id`` is current. Only one job may write to a lake at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import month, year

from airshed import schemas
from airshed.functions.clock import Day, calendar_day, utc_date
from airshed.operators.readings import filter_date_range
from airshed.sources.files import Folder, WorkFolder
from airshed.sources.tables import Table

PARTITION_COLUMNS = ("year", "month", "day")
LAKE_COLUMNS = ("load_id", *schemas.READING_COLUMNS)

_PENDING_DIR = "_pending"
_COMPLETE_MARKER = "_COMPLETE"
_APPLIED_MARKER = "_APPLIED"


def with_partition_columns(readings: DataFrame) -> DataFrame:
    """Add year, month and day partition columns derived from each reading's UTC date."""
    reading_date = utc_date("dt")
    return readings.withColumns(
        {
            "year": year(reading_date),
            "month": month(reading_date),
            "day": F.day(reading_date),
        }
    )


@dataclass(frozen=True)
class Lake:
    """A data lake rooted at ``folder``."""

    folder: Folder

    def read(self) -> DataFrame:
        """Read all rows, including the partition columns."""
        return self._table.read()

    def since(self, start_day: Day | None) -> DataFrame:
        """Read rows on or after ``start_day``, pruning earlier partitions."""
        return filter_date_range(self.read(), start=start_day)

    def on(self, days: Sequence[Day]) -> DataFrame:
        """Read the partitions for ``days`` without listing any other partitions."""
        partition_dirs = {
            "year={}/month={}/day={}".format(*calendar_day(day)) for day in days
        }
        return self._table.read(sorted(partition_dirs))

    def stream(self) -> DataFrame:
        """Stream rows as files arrive. Overwritten files are skipped and their replacements read."""
        return self._table.stream(ignoreMissingFiles=True)

    def append(self, readings: DataFrame) -> None:
        """Append readings without modifying existing files."""
        self._table.append(_repartition_for_write(readings))

    def replace_days(self, readings: DataFrame) -> None:
        """Overwrite the day partitions in ``readings``, which may be derived from this lake.

        Partition overwrites aren't atomic, so the new data is first staged in full inside the lake.
        After a failure, :meth:`recover` completes the overwrite from the staged copy.
        """
        if not self.folder.exists():
            self._table.replace_partitions(_repartition_for_write(readings))
            return
        pending_folder = WorkFolder(self.folder / _PENDING_DIR, uuid4().hex)
        Table(pending_folder, schemas.LAKE_READING_SCHEMA).append(
            readings.select(*LAKE_COLUMNS)
        )
        pending_folder.mark(_COMPLETE_MARKER)
        self._apply(pending_folder)
        pending_folder.remove()

    def recover(self) -> None:
        """Complete any partition overwrite interrupted in an earlier run. Jobs call this first."""
        for name in (self.folder / _PENDING_DIR).names():
            pending_folder = self.folder / _PENDING_DIR / name
            applied_marker = self.folder / _APPLIED_MARKER / name
            if (
                pending_folder / _COMPLETE_MARKER
            ).exists() and not applied_marker.exists():
                self._apply(pending_folder)

    def _apply(self, pending_folder: Folder) -> None:
        self._table.replace_partitions(
            _repartition_for_write(
                Table(pending_folder, schemas.LAKE_READING_SCHEMA).read()
            )
        )
        # Keep the marker outside the staged copy so that a partially deleted copy isn't reapplied.
        (self.folder / _APPLIED_MARKER).mark(pending_folder.path.rsplit("/", 1)[1])

    @property
    def _table(self) -> Table:
        schema = f"{schemas.LAKE_READING_SCHEMA}, {schemas.fields_ddl(PARTITION_COLUMNS, 'INT')}"
        return Table(self.folder, schema, PARTITION_COLUMNS)


def _repartition_for_write(readings: DataFrame) -> DataFrame:
    """Rebalance readings by day to avoid small files while splitting large days across tasks."""
    return with_partition_columns(readings.select(*LAKE_COLUMNS)).hint(
        "rebalance", *PARTITION_COLUMNS
    )

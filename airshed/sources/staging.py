"""Staging area for JSON files of readings to be ingested by the load job."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from airshed.operators.records import (
    PROVENANCE_COLUMNS,
    JSON_ARRAY_START_PATTERN,
    split_json_arrays,
    split_json_files,
)
from airshed.schemas import (
    POINT_COLUMNS,
    POLLUTANTS,
    READING_COLUMNS,
    fields_ddl,
    json_name,
)
from airshed.sources.files import Folder
from airshed.sources.scratch import materialize
from airshed.sources.tables import Table

# Uniquely identifies a staged file, even if it reuses the name of an earlier file.
FILE_KEY = ("file", "size", "written_at")

_STAGED_READING_SCHEMA = f"""
    dt BIGINT, {fields_ddl(map(json_name, (*POINT_COLUMNS, *POLLUTANTS)), "DOUBLE")}, aqi_level BIGINT
"""
_FILE_METADATA_COLUMNS = (
    "_metadata.file_path AS file",
    "_metadata.file_size AS size",
    "unix_micros(_metadata.file_modification_time) AS written_at",
)


@dataclass(frozen=True)
class Staging:
    """Staged readings anywhere under ``folder``. Files over ``split_bytes`` are read in splits."""

    folder: Folder
    split_bytes: int = 64 << 20

    @property
    def extracted(self) -> Folder:
        """The extract job's output folder. Files staged outside it are never overwritten."""
        return self.folder / "extracted"

    def replace(self, readings: DataFrame) -> None:
        """Stage provider readings as splittable JSON Lines, overwriting the last run's output."""
        renamed_columns = [
            col(column).alias(json_name(column)) for column in READING_COLUMNS
        ]
        self._table.overwrite(readings.select(*renamed_columns, *PROVENANCE_COLUMNS))

    def readings(self) -> DataFrame:
        """Return the readings written by :meth:`replace`."""
        renamed_columns = [
            col(json_name(column)).alias(column) for column in READING_COLUMNS
        ]
        return self._table.read().select(*renamed_columns)

    def files(self) -> DataFrame:
        """Return the ``FILE_KEY`` of each staged file without reading its contents."""
        files_df = self.folder.spark.read.load(
            self.folder.path, format="binaryFile", recursiveFileLookup=True
        )
        return files_df.selectExpr(*_FILE_METADATA_COLUMNS)

    def records(self, files_df: DataFrame | None = None) -> DataFrame:
        """Read raw records from all staged files, or from a subset of :meth:`files`.

        Files starting with a bracket are read as one JSON array, and all others as JSON Lines. Each
        array is parsed by a single task, so large inputs should use JSON Lines or multiple files.
        """
        is_large = col("size") > self.split_bytes
        small_files_df = self._text(whole_files=True).filter(~is_large)
        lines_df = self._text(whole_files=False).filter(
            is_large & col("text").rlike(r"\S")
        )
        if files_df is not None:
            # Spark pushes this filter down to the listing, so files of earlier loads aren't opened.
            is_recent = (
                col("written_at") >= files_df.agg(F.min("written_at")).first()[0]
            )
            small_files_df, lines_df = (
                df.filter(is_recent).join(files_df, list(FILE_KEY), "left_semi")
                for df in (small_files_df, lines_df)
            )
        return split_json_files(small_files_df).unionByName(_lines_to_records(lines_df))

    def _text(self, whole_files: bool) -> DataFrame:
        df = self.folder.spark.read.text(
            self.folder.path, wholetext=whole_files, recursiveFileLookup=True
        )
        return df.selectExpr(
            *_FILE_METADATA_COLUMNS, "_metadata.file_block_start", "value AS text"
        )

    @property
    def _table(self) -> Table:
        return Table(self.extracted, _STAGED_READING_SCHEMA, format="json")


def _lines_to_records(lines_df: DataFrame) -> DataFrame:
    """Convert lines to records, reassembling and parsing files that start with a JSON array."""
    lines_df = lines_df.withColumn(
        "place", struct("file_block_start", monotonically_increasing_id())
    )
    is_array = min_by(col("text").rlike(JSON_ARRAY_START_PATTERN), "place").alias(
        "is_array"
    )
    flagged_df = lines_df.join(
        materialize(lines_df.groupBy("file").agg(is_array)), "file"
    )
    sorted_lines = sort_array(collect_list(struct("place", "text")))["text"]
    arrays_df = (
        flagged_df.filter("is_array")
        .groupBy("file")
        .agg(array_join(sorted_lines, "\n").alias("text"))
    )
    records_df = flagged_df.filter("NOT is_array").selectExpr(
        "file", "text", "true AS file_readable"
    )
    return records_df.unionByName(
        split_json_arrays(arrays_df, name="file", text="text")
    )

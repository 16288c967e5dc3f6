"""File-backed tables with explicit schemas."""

import secrets
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import array, inline
from pyspark.sql.types import StructType

from airshed import schemas
from airshed.sources.files import Folder

LANDED_TABLE_SCHEMAS = {
    "history_responses": schemas.HISTORY_RESPONSE_SCHEMA,
    "lake_readings": schemas.LAKE_READING_SCHEMA,
    "load_lineage": schemas.LINEAGE_SCHEMA,
    "staged_files": schemas.STAGED_FILE_SCHEMA,
    "station_log": schemas.STATION_READING_SCHEMA,
    "station_messages": schemas.MESSAGE_SCHEMA,
    "station_polls": schemas.STATION_POLL_SCHEMA,
    "storm_tracks": schemas.STORM_FIX_SCHEMA,
}

# Caps the micro-batch size when a stream processes a backlog.
_BATCH_BYTES = 32 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the landed table ``<data_dir>/<name>.parquet``, either a single file or a folder."""
    return spark.read.schema(LANDED_TABLE_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1).select(inline(array().cast(f"ARRAY<STRUCT<{schema}>>"))).limit(0)
    )


@dataclass(frozen=True)
class Table:
    """A file-backed table that reads as empty until the first write."""

    folder: Folder
    schema: str
    partition_by: Sequence[str] = ()
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, partition_dirs: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table or only ``partition_dirs``, with columns in schema order."""
        folders = (
            [self.folder]
            if partition_dirs is None
            else [self.folder / name for name in partition_dirs]
        )
        paths = [folder.path for folder in folders if folder.exists()]
        if not paths:
            return create_empty_df(self.folder.spark, self.schema)
        reader = self.folder.spark.read.option("basePath", self.folder.path)
        df = reader.load(paths, self.format, self.schema, **self.options)
        return df.selectExpr(StructType.fromDDL(self.schema).names)

    def stream(self, **options: str | int | bool) -> DataFrame:
        """Stream rows as files arrive, passing ``options`` to the file source."""
        path = self.folder.create().path
        options = {**options, **self.options}
        if "maxFilesPerTrigger" not in options:
            options.setdefault("maxBytesPerTrigger", _BATCH_BYTES)
        return self.folder.spark.readStream.load(
            path, self.format, self.schema, **options
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        writer = self._writer(df).option("partitionOverwriteMode", "static")
        writer.save(self.folder.path, mode="overwrite")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all others untouched."""
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.save(self.folder.path, mode="overwrite")

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        # With the default attempt ID, the commit would include task files left by a killed append.
        attempt_id = 1 + secrets.randbelow(2**30)
        writer = self._writer(df).option(
            "mapreduce.job.application.attempt.id", attempt_id
        )
        writer.save(self.folder.path, mode="append")

    def append_unseen(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Append only rows whose key isn't already in the table, making the write idempotent."""
        self.append(
            df.join(self.read(), list(key_columns), "left_anti").select(df.columns)
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format(self.format).options(**self.options)
        return writer.partitionBy(*self.partition_by) if self.partition_by else writer

"""Storage, export and SQL access for the warehouse's four-table star schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airshed import schemas
from airshed.functions.aqi import pm25_aqi_sql
from airshed.operators.star import StarSchema, compute_table_stats
from airshed.session import run_concurrently, configured
from airshed.sources.connector import ExternalTable, open_external_table
from airshed.sources.files import Folder
from airshed.sources.tables import Table

# Each table's schema and partition columns.
_TABLE_SPECS = {
    "dim_location": (schemas.DIM_LOCATION_SCHEMA, ()),
    "dim_date": (schemas.DIM_DATE_SCHEMA, ()),
    "fact_air_quality": (schemas.FACT_SCHEMA, ("date_id",)),
    "daily_avg": (schemas.DAILY_AVG_SCHEMA, ("date_id",)),
}


@dataclass(frozen=True)
class Warehouse:
    """The star schema stored under ``folder``, with a file ``format`` and read/write options."""

    folder: Folder
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def dim_location(self) -> Table:
        """Location dimension: one row per point."""
        return self._table("dim_location")

    @property
    def dim_date(self) -> Table:
        """Date dimension: one row per date with readings."""
        return self._table("dim_date")

    @property
    def fact(self) -> Table:
        """Fact table: one row per current reading, partitioned by date."""
        return self._table("fact_air_quality")

    @property
    def daily_avg(self) -> Table:
        """Daily means: one row per date and point, partitioned by date."""
        return self._table("daily_avg")

    def read(self) -> StarSchema:
        """Read the current contents of all four tables."""
        return StarSchema(*(self._table(name).read() for name in StarSchema._fields))

    def replace_daily_means(
        self, means: DataFrame, run_number: int | None = None
    ) -> None:
        """Overwrite the date partitions present in ``means``, tagging rows with ``run_number``."""
        # Keep the write parallel: a single task writing all these small files would be I/O-bound.
        write_conf = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
        with configured(means.sparkSession, write_conf):
            self.daily_avg.replace_partitions(
                repartition_for_write(with_run_number(means, run_number))
            )

    def _table(self, name: str) -> Table:
        return Table(self.folder / name, *_TABLE_SPECS[name], self.format, self.options)


@dataclass(frozen=True)
class ExternalWarehouse:
    """The star schema stored in any Spark data source.

    ``target`` is a template such as ``s3a://bucket/export/{table}``, or ``dataset.{table}`` for a
    warehouse connector. Option values may also contain ``{table}``. An option prefixed with a table
    name, such as ``daily_avg:clusteredFields``, applies only to that table.
    """

    spark: SparkSession
    target: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if "{table}" not in self.target:
            raise ValueError(f"The target needs a {{table}} placeholder: {self.target}")

    def table(self, name: str) -> ExternalTable:
        """Open the named table with its location and options resolved."""
        options = {}
        for key in sorted(self.options, key=lambda key: ":" in key):
            table_prefix, _, option = key.rpartition(":")
            if table_prefix in ("", name):
                options[option] = self.options[key].replace("{table}", name)
        (schema, partition_by), location = _TABLE_SPECS[name], self.target.replace(
            "{table}", name
        )
        return open_external_table(
            self.spark, location, schema, self.format, options, partition_by
        )

    def read(self) -> StarSchema:
        """Read the current contents of all four tables."""
        return StarSchema(*(self.table(name).read() for name in StarSchema._fields))


def with_run_number(means: DataFrame, run_number: int | None) -> DataFrame:
    """Add the ``run_number`` audit column to the daily means."""
    return means.withColumn("run_number", lit(run_number).cast("int"))


def repartition_for_write(df: DataFrame) -> DataFrame:
    """Rebalance by date to limit small files and skew, and sort by point for fast lookups."""
    return df.hint("rebalance", "date_id").sortWithinPartitions(
        "date_id", *schemas.POINT_COLUMNS
    )


def export_star(
    star: StarSchema,
    target: str,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite an :class:`ExternalWarehouse`, then read it back and return its table sizes."""
    warehouse = ExternalWarehouse(
        star.dim_date.sparkSession, target, format, options or {}
    )

    def export_table(name: str, df: DataFrame) -> None:
        _, partition_by = _TABLE_SPECS[name]
        warehouse.table(name).overwrite(
            repartition_for_write(df) if partition_by else df
        )

    run_concurrently(
        warehouse.spark,
        *(partial(export_table, *table) for table in star._asdict().items()),
    )
    return compute_table_stats(warehouse.read())


def run_sql(
    star: StarSchema, query: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run SQL over the four tables, with ``pm25_aqi(x)`` and bound ``:name`` parameters."""
    spark = star.fact_air_quality.sparkSession
    for name, df in star._asdict().items():
        df.createOrReplaceTempView(name)
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION pm25_aqi(concentration DOUBLE) RETURNS DOUBLE "
        f"RETURN {pm25_aqi_sql('concentration')}"
    )
    return spark.sql(query, args=dict(parameters or {}))

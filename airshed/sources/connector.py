"""External tables accessed through any Spark data source, with a file-backed alternative."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from airshed.sources.files import Folder
from airshed.sources.tables import Table

FILE_FORMATS = ("avro", "csv", "json", "orc", "parquet")


@dataclass(frozen=True)
class ConnectorTable:
    """The table ``name`` in the data source ``format``. It must exist before it can be read."""

    spark: SparkSession
    name: str
    schema: str
    format: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Read the table, selecting and casting columns to match the declared schema."""
        df = self.spark.read.load(self.name, self.format, **self.options)
        declared_schema = StructType.fromDDL(self.schema)
        return df.select(
            *(col(column.name).cast(column.dataType) for column in declared_schema)
        )

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        df.write.save(self.name, self.format, "append", **self.options)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        df.write.save(self.name, self.format, "overwrite", **self.options)


ExternalTable = Table | ConnectorTable


def open_external_table(
    spark: SparkSession,
    name: str,
    schema: str,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
    partition_by: tuple[str, ...] = (),
) -> ExternalTable:
    """Open ``name`` as a folder path for file formats, or as a connector table otherwise.

    ``partition_by`` only applies to file formats; a warehouse service manages its own layout.
    """
    if format in FILE_FORMATS:
        return Table(Folder(spark, name), schema, partition_by, format, options or {})
    return ConnectorTable(spark, name, schema, format, options or {})

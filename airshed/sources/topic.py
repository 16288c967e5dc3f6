"""The station topic, backed by Kafka or by files. Both backends expose the same schema."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from airshed import schemas
from airshed.sources.files import Folder
from airshed.sources.tables import Table

Offsets = Mapping[int, int]
# The starting position for a stream with a new checkpoint.
StartingOffsets = Literal["earliest", "latest"] | Offsets

_KAFKA_SCHEME = "kafka://"
_KAFKA_COLUMNS = {
    "msg_offset": "offset",
    "msg_partition": "partition",
    "sent_at": "timestamp",
    "msg_key": "key",
    "msg_value": "value",
}


def filter_offset_range(
    messages: DataFrame, start: Offsets | None = None, end: Offsets | None = None
) -> DataFrame:
    """Filter messages to each partition's ``start`` (inclusive) and ``end`` (exclusive) offsets.

    A partition missing from ``start`` or ``end`` is unbounded on that side.
    """
    partition = col("msg_partition")
    offset = col("msg_offset")
    predicates = [
        (partition != partition_id) | (offset >= start_offset)
        for partition_id, start_offset in (start or {}).items()
    ]
    predicates += [
        (partition != partition_id) | (offset < end_offset)
        for partition_id, end_offset in (end or {}).items()
    ]
    return reduce(DataFrame.where, predicates, messages)


@dataclass(frozen=True)
class FolderTopic:
    """A file-backed topic, used as an archive or when no broker is available.

    Publishing doesn't assign partitions or offsets, but preserves any that messages already have.
    """

    folder: Folder
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def read(
        self, start: Offsets | None = None, end: Offsets | None = None
    ) -> DataFrame:
        """Read the stored messages, optionally within an offset range."""
        return filter_offset_range(self._table.read(), start, end)

    def stream(self) -> DataFrame:
        """Stream messages, starting from the earliest."""
        return self._table.stream()

    def stream_from(
        self, start: StartingOffsets | None, checkpoint: Folder
    ) -> DataFrame:
        """Stream messages from ``start``, or from the start position saved in ``checkpoint``.

        Messages may lack offsets, so ``latest`` is saved as the list of existing files to skip.
        """
        start_folder = checkpoint / "start"
        start_table = Table(
            start_folder, "file STRING, msg_partition INT, msg_offset BIGINT"
        )
        file_path = col("_metadata.file_path").alias("file")
        if not (start_folder / "_PINNED").exists():
            if start == "latest" and self.folder.exists():
                start_table.overwrite(self._table.read().select(file_path).distinct())
            else:
                start_offsets = start.items() if isinstance(start, Mapping) else []
                rows = [
                    (None, partition, offset) for partition, offset in start_offsets
                ]
                start_table.overwrite(
                    start_folder.spark.createDataFrame(rows, start_table.schema)
                )
            start_folder.mark("_PINNED")
        saved_offsets = dict(
            start_table.read().select(*schemas.MESSAGE_KEY).dropna().collect()
        )
        new_messages = (
            self.stream()
            .select("*", file_path)
            .join(start_table.read(), "file", "left_anti")
        )
        return filter_offset_range(new_messages.drop("file"), saved_offsets)

    def publish(self, messages: DataFrame) -> None:
        """Append a batch of messages."""
        if (self.folder / "_spark_metadata").exists():
            raise ValueError(
                f"{self.folder.path} is fed by a stream; readers would miss a batch."
            )
        self._table.append(messages)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that publishes messages with exactly-once semantics."""
        return messages.writeStream.format("parquet").option("path", self.folder.path)

    @property
    def _table(self) -> Table:
        return Table(self.folder, schemas.MESSAGE_SCHEMA, (), self.format, self.options)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once publishing. Requires the ``spark-sql-kafka`` package.

    ``options`` are passed to every reader and writer, and override the defaults.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(
        self, start: Offsets | None = None, end: Offsets | None = None
    ) -> DataFrame:
        """Read the retained messages. Offset bounds, if given, must cover every partition."""
        offset_options = {
            "startingOffsets": self._position(start or "earliest"),
            "endingOffsets": self._position(end or "latest"),
        }
        reader = self.spark.read.format("kafka").options(
            **offset_options | self._subscription
        )
        return from_kafka(reader.load())

    def stream(self) -> DataFrame:
        """Stream messages, starting from the latest offsets if the checkpoint is new."""
        return self.stream_from("latest")

    def stream_from(
        self, start: StartingOffsets | None, checkpoint: Folder | None = None
    ) -> DataFrame:
        """Stream messages from ``start``. The Kafka source checkpoints that position itself."""
        offset_options = {
            "startingOffsets": self._position(start or "latest"),
            # Cap the number of messages per micro-batch when processing a backlog.
            "maxOffsetsPerTrigger": "100000000",
        }
        reader = self.spark.readStream.format("kafka").options(
            **offset_options | self._subscription
        )
        return from_kafka(reader.load())

    def publish(self, messages: DataFrame) -> None:
        """Publish a batch of messages."""
        to_kafka(messages).write.format("kafka").options(**self._publication).save()

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that publishes messages to the topic."""
        return (
            to_kafka(messages).writeStream.format("kafka").options(**self._publication)
        )

    def _position(self, start: StartingOffsets) -> str:
        return start if isinstance(start, str) else json.dumps({self.name: start})

    @property
    def _subscription(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            # The topic is keyed by station, so a skewed partition may need multiple tasks.
            "maxRecordsPerPartition": "500000",
            **self.options,
        }

    @property
    def _publication(self) -> dict[str, str]:
        target_options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        return {**target_options, "kafka.acks": "all", **self.options}


Topic = FolderTopic | KafkaTopic


def from_kafka(records: DataFrame) -> DataFrame:
    """Map Kafka source columns to the library's message schema."""
    return records.selectExpr(
        *(
            f"{kafka_column} AS {alias}"
            for alias, kafka_column in _KAFKA_COLUMNS.items()
        )
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Map messages to the ``key`` and ``value`` columns that the Kafka sink expects."""
    return messages.selectExpr("msg_key AS key", "msg_value AS value")


def open_topic(
    spark: SparkSession,
    address: str,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> Topic:
    """Open a topic at ``kafka://host:port[,host:port]/name`` or in a folder of ``format`` files."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(Folder(spark, address), format, options or {})
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"Expected kafka://host:port/topic, got {address}")
    return KafkaTopic(spark, servers, name, options or {})

"""Hourly feed health metrics, to distinguish feed outages and failures from inactive stations."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from airshed.functions.clock import epoch_hour, hour_start
from airshed.operators.polls import (
    FAILURE_COLUMNS,
    NO_DATA_FAILURES,
    SOURCE_COLUMNS,
    classify_polls,
)
from airshed.schemas import fields_ddl
from airshed.session import cached, run_concurrently
from airshed.sources.files import Folder
from airshed.sources.sinks import AppendTable, MicroBatch
from airshed.streaming.runner import DEFAULT_INTERVAL, start_foreach_batch

_COUNT_COLUMNS = ("polls", "failed_polls", "quiet_polls", "messages")
_SOURCE_HOUR_KEY = [*SOURCE_COLUMNS, "hour_start"]


@dataclass(frozen=True)
class FeedHealth:
    """Polls that produced no messages, and hourly counts per source (feed and bounding box).

    Counts are additive, so each micro-batch appends its own partial counts. The query is stateless
    and accepts arbitrarily late data.
    """

    folder: Folder

    @property
    def failures(self) -> AppendTable:
        """Table of polls that produced no messages, with their ``failure`` type."""
        schema = "poll_id BIGINT, feed STRING, polled_at TIMESTAMP, status_code INT, failure STRING"
        return AppendTable(self.folder / "failures", schema, dated_by="polled_at")

    def read(self) -> DataFrame:
        """Return every source's counts and ``status`` for each hour in which any source polled."""
        counts = self._counts.read()
        # Safe to collect: the set is bounded by the time range, and every hour is in the output.
        hours = counts.agg(collect_set("hour_start")).scalar()
        expected = (
            counts.select(*SOURCE_COLUMNS)
            .distinct()
            .withColumn("hour_start", explode(hours))
        )
        status = (
            when(col("polls") == 0, "dead")
            .when(col("failed_polls") == col("polls"), "failing")
            .when(col("messages") == 0, "silent")
            .otherwise("delivering")
        )
        return (
            counts.unionByName(
                expected.withColumns(dict.fromkeys(_COUNT_COLUMNS, lit(0)))
            )
            .groupBy(_SOURCE_HOUR_KEY)
            .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
            .withColumn("status", status)
        )

    def write(self, outcomes: DataFrame, batch: MicroBatch) -> None:
        """Append the hourly counts and failures from a micro-batch of poll outcomes."""
        hour = hour_start(epoch_hour(unix_seconds("polled_at"))).alias("hour_start")
        counts = outcomes.groupBy(*SOURCE_COLUMNS, hour).agg(
            count("*").alias("polls"),
            count_if(~col("failure").isin(*NO_DATA_FAILURES)).alias("failed_polls"),
            count_if(col("failure").isin(*NO_DATA_FAILURES)).alias("quiet_polls"),
            F.sum("messages").alias("messages"),
        )
        failures = outcomes.filter("failure IS NOT NULL").select(*FAILURE_COLUMNS)
        with cached(outcomes):
            run_concurrently(
                outcomes.sparkSession,
                lambda: self._counts.write(counts, batch),
                lambda: self.failures.write(failures, batch),
            )

    @property
    def _counts(self) -> AppendTable:
        bbox_ddl = fields_ddl(SOURCE_COLUMNS[1:], "DOUBLE")
        counts_ddl = fields_ddl(_COUNT_COLUMNS, "BIGINT")
        schema = f"feed STRING, {bbox_ddl}, hour_start TIMESTAMP, {counts_ddl}"
        return AppendTable(self.folder / "counts", schema, dated_by="hour_start")


def start_feed_health(
    feeds: list[DataFrame],
    health: FeedHealth,
    checkpoint: Folder,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain ``health`` from the feeds' poll streams. Runs alongside the producer."""
    outcomes = classify_polls(reduce(DataFrame.unionByName, feeds))
    return start_foreach_batch(outcomes, health.write, checkpoint, interval)

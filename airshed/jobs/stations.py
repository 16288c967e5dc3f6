"""Batch jobs for the station topic: publishing polls and backfilling missed messages."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_seconds

from airshed.operators.messages import decode_messages, encode_messages
from airshed.operators.polls import failed_polls, reported_items
from airshed.operators.readings import collect_distinct_days
from airshed.schemas import STATION_COLUMNS
from airshed.session import cached, run_concurrently
from airshed.sources.sinks import AppendTable
from airshed.sources.topic import Topic

logger = logging.getLogger(__name__)


def publish_polls(polls: DataFrame, topic: Topic) -> dict[str, int]:
    """Publish a message for each reporting station in the polls of all feeds.

    Failed polls don't fail the job; their counts by failure type are logged and returned.
    """
    _, failure_counts = run_concurrently(
        polls.sparkSession,
        lambda: topic.publish(encode_messages(reported_items(polls))),
        lambda: dict(failed_polls(polls).groupBy("failure").count().collect()),
    )
    if failure_counts:
        logger.warning("Polls that gave no stations: %s", failure_counts)
    return failure_counts


def backfill_station_log(messages: DataFrame, station_log: AppendTable) -> DataFrame:
    """Append and return the distinct replayed readings that are missing from the station table.

    Replayed and existing rows are grouped together, so the comparison is null-safe and partial
    aggregation removes duplicates before the shuffle. Existing rows are pruned to the replay's days.
    """
    readings = decode_messages(messages).select(*STATION_COLUMNS).dropna(how="all")
    with cached(readings) as replayed:
        days = collect_distinct_days(replayed, unix_seconds("measured_at"))
        existing = station_log.read([*days, None]).withColumn("stored", lit(True))
        missing = (
            existing.unionByName(replayed.withColumn("stored", lit(False)))
            .groupBy(*STATION_COLUMNS)
            .agg(F.max("stored").alias("stored"))
            .filter("NOT stored")
        )
        return station_log.append(missing.drop("stored"))

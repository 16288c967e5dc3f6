"""Star schema tables derived from lake readings."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    create_map,
    lit,
    month,
    pmod,
    unix_date,
    xxhash64,
    year,
)

from airshed.functions.clock import day_of_week, utc_date, utc_hour
from airshed.functions.keys import date_id, fact_id, location_id
from airshed.operators.readings import get_latest_readings_with_aqi
from airshed.operators.skew import spread
from airshed.schemas import (
    DAILY_MEAN_COLUMNS,
    FACT_POLLUTANTS,
    POINT_COLUMNS,
    READING_KEY,
)
from airshed.sources.scratch import materialize

# A day with more readings than this is written by several tasks.
FILE_ROWS = 2_000_000


class StarSchema(NamedTuple):
    """The four warehouse tables. Field names match the SQL table names."""

    dim_location: DataFrame
    dim_date: DataFrame
    fact_air_quality: DataFrame
    daily_avg: DataFrame


def build_star(readings: DataFrame) -> StarSchema:
    """Build all four tables as lazy views over the lake."""
    facts = build_fact(readings)
    return StarSchema(
        build_dim_location(readings),
        build_dim_date(readings),
        facts,
        daily_means(facts),
    )


def build_dim_location(readings: DataFrame) -> DataFrame:
    """Build the location dimension with one row per point, including off-grid points."""
    return (
        readings.select(*POINT_COLUMNS)
        .distinct()
        .withColumn("location_id", location_id())
    )


def build_dim_date(readings: DataFrame) -> DataFrame:
    """Build the date dimension with one row per UTC date that has a reading."""
    dates = readings.select(utc_date("dt").alias("date")).distinct()
    return dates.select(
        "date",
        year("date").alias("year"),
        month("date").alias("month"),
        F.day("date").alias("day"),
        date_id("date").alias("date_id"),
        day_of_week("date").alias("day_of_week"),
    )


def build_fact(readings: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Build one fact per deduplicated reading; see :func:`get_latest_readings` for ``within``.

    Surrogate keys are derived from the reading, so they need no dimension lookup and cannot be
    missing. The natural key (``dt``, ``lat``, ``lon``) is retained to disambiguate ID collisions.

    Without ``within``, readings are repartitioned by date and point, which also suits daily means.
    """
    dated_readings = readings.withColumn("date_id", date_id(utc_date("dt")))
    if not within:
        dated_readings = spread(
            dated_readings, "date_id", *POINT_COLUMNS, like=readings
        )
    key_cols = {"hour": utc_hour("dt"), "location_id": location_id()}
    return (
        get_latest_readings_with_aqi(dated_readings, [*within, "date_id"])
        .withColumns(key_cols)
        .withColumn("fact_id", fact_id())
        .select(
            "date_id",
            *key_cols,
            *FACT_POLLUTANTS,
            "aqi",
            "aqi_level",
            "fact_id",
            *READING_KEY,
        )
    )


def scan_days(readings: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """Return one row per point and day, plus daily row counts, from a single three-column scan.

    The returned DataFrame is sufficient to build both dimensions.
    """
    point_days = readings.groupBy(
        *POINT_COLUMNS, unix_date(utc_date("dt")).alias("day_number")
    )
    point_days = materialize(
        point_days.agg(F.min("dt").alias("dt"), count("*").alias("rows"))
    )
    daily_counts = point_days.groupBy("day_number").sum("rows").dropna().collect()
    return point_days, dict(sorted(daily_counts))


def build_partitioned_fact(
    readings: DataFrame, rows_per_day: Mapping[int, int]
) -> DataFrame:
    """Build the facts in one shuffle, partitioned for few files per day and sorted by point.

    Readings are repartitioned by day and a hash of their key, which also distributes skewed
    points. Deduplication reuses the same partitioning.
    """
    files_per_large_day = {
        day: -(-row_count // FILE_ROWS)
        for day, row_count in rows_per_day.items()
        if row_count > FILE_ROWS
    }
    file_counts = create_map(*map(lit, chain(*files_per_large_day.items()))).cast(
        "map<int, int>"
    )
    day = unix_date(utc_date("dt"))
    bucket = pmod(xxhash64(*READING_KEY), coalesce(file_counts[day], lit(1)))
    partition_cols = {"day_number": day, "share": bucket}
    facts = build_fact(
        readings.withColumns(partition_cols).repartition(*partition_cols),
        within=list(partition_cols),
    )
    return facts.sortWithinPartitions("date_id", *POINT_COLUMNS)


def daily_means(facts: DataFrame) -> DataFrame:
    """Compute the fact count and the means of AQI and six pollutants per date and point.

    Daily AQI is the mean of the readings' AQI values, not the AQI of their mean PM2.5.
    """
    return facts.groupBy("date_id", "location_id", *POINT_COLUMNS).agg(
        count("*").alias("readings"),
        *(
            avg(measure).alias(output_col)
            for output_col, measure in DAILY_MEAN_COLUMNS.items()
        ),
    )


def join_dimensions(
    table: DataFrame, dim_date: DataFrame, dim_location: DataFrame
) -> DataFrame:
    """Join facts or daily means to both dimensions, which may be filtered.

    To prevent join fan-out, dimensions are deduplicated in case several runs appended the same
    rows, and the location join key includes the coordinates in case IDs collide.
    """
    date_joined = table.join(dim_date.distinct(), "date_id")
    return date_joined.join(dim_location.distinct(), ["location_id", *POINT_COLUMNS])


def compute_table_stats(star: StarSchema) -> DataFrame:
    """Compute each table's row count and date range, for reconciling two copies."""
    stats_dfs = []
    for table_name, df in star._asdict().items():
        date_col = (
            col("date_id") if "date_id" in df.columns else lit(None).cast("bigint")
        )
        stats_dfs.append(
            df.agg(
                lit(table_name).alias("table_name"),
                count("*").alias("row_count"),
                F.min(date_col).alias("first_date_id"),
                F.max(date_col).alias("last_date_id"),
            )
        )
    return reduce(DataFrame.union, stats_dfs)

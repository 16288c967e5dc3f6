"""Data lake and warehouse audits: lineage, revisions, key collisions and AQI fallbacks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    date_add,
    desc,
    expr,
    first,
    format_string,
    lag,
    lit,
    make_date,
    month,
    row_number,
    struct,
    when,
    year,
)

from airshed.functions.aqi import PM25_BANDS, pm25_aqi
from airshed.functions.clock import HOUR, epoch_hour, hour_of_day, utc_date
from airshed.functions.keys import date_id, fact_id, location_id
from airshed.operators.readings import get_latest_readings
from airshed.schemas import POINT_COLUMNS, POLLUTANTS, READING_KEY


def summarize_pending_days(pending_df: DataFrame) -> DataFrame:
    """Summarize pending lake rows by day partition, ranked newest first, with the next cursor.

    The unpartitioned window is safe because its input has only one row per day.
    """
    newest_first = Window.orderBy(desc("date"))
    return (
        pending_df.groupBy("year", "month", "day")
        .agg(
            count("*").alias("row_count"),
            count_distinct(*POINT_COLUMNS).alias("points"),
        )
        .withColumn("date", make_date("year", "month", "day"))
        .select(
            "date",
            format_string("year=%d/month=%d/day=%d", "year", "month", "day").alias(
                "folder"
            ),
            row_number().over(newest_first).alias("position"),
            "row_count",
            "points",
            date_add(first("date").over(newest_first), 1).alias("next_cursor"),
        )
    )


def reconcile_lineage(readings: DataFrame, lineage: DataFrame) -> DataFrame:
    """Return lineage and lake row counts per load, with a status that identifies any mismatch."""
    lineage_stats_df = lineage.groupBy("load_id").agg(
        count("*").alias("lineage_rows"), F.max("executed_at").alias("last_executed_at")
    )
    lake_stats_df = readings.groupBy("load_id").agg(
        count("*").alias("lake_rows"),
        utc_date(F.min("dt")).alias("first_date"),
        utc_date(F.max("dt")).alias("last_date"),
    )
    status = (
        when(col("lineage_rows") == 0, "no_lineage")
        .when(col("lake_rows") == 0, "no_data")
        .when(col("lineage_rows") > 1, "repeated")
        .otherwise("ok")
    )
    count_cols = ["lineage_rows", "lake_rows"]
    return (
        lineage_stats_df.join(lake_stats_df, "load_id", "full")
        .fillna(0, count_cols)
        .select("load_id", *count_cols, "last_executed_at", "first_date", "last_date")
        .withColumn("status", status)
    )


def find_revisions(readings: DataFrame) -> DataFrame:
    """Return each version of a reading that differs from the previous one, with the changed columns."""
    compare_cols = sorted(("aqi_level", *POLLUTANTS))
    load_window = Window.partitionBy(*READING_KEY).orderBy("load_id")
    change_exprs = [
        expr(f"IF({name} <=> before.{name}, NULL, '{name}')") for name in compare_cols
    ]
    return (
        readings.select(*READING_KEY, "load_id", *compare_cols)
        .distinct()
        .withColumn("before", lag(struct("load_id", *compare_cols)).over(load_window))
        .filter(col("before").isNotNull())
        .select(
            *READING_KEY,
            "load_id",
            col("before.load_id").alias("previous_load_id"),
            concat_ws(",", *change_exprs).alias("changed_columns"),
            col("before.pm2_5").alias("old_pm2_5"),
            col("pm2_5").alias("new_pm2_5"),
        )
        .filter(col("changed_columns") != "")
    )


def summarize_aqi_fallbacks(readings: DataFrame) -> DataFrame:
    """Summarize readings that match no PM2.5 band and get the fallback AQI, by month and reason."""
    pm2_5, day = col("pm2_5"), utc_date("dt")
    reason = (
        when(pm2_5 < PM25_BANDS[0].low, "negative")
        .when(pm2_5 > PM25_BANDS[-1].high, "above_scale")
        .when(pm25_aqi(unmatched=None).isNull(), "between_bands")
    )
    monthly_total = F.sum("readings").over(Window.partitionBy("year", "month"))
    return (
        get_latest_readings(readings)
        .filter(pm2_5.isNotNull())
        .groupBy(
            year(day).alias("year"), month(day).alias("month"), reason.alias("reason")
        )
        .agg(
            count("*").alias("readings"),
            count_distinct(*POINT_COLUMNS).alias("points"),
            F.min(pm2_5).alias("min_pm2_5"),
            F.max(pm2_5).alias("max_pm2_5"),
        )
        .withColumn("share", col("readings") / monthly_total)
        .filter(col("reason").isNotNull())
    )


def hashed_keys(readings: DataFrame) -> DataFrame:
    """Return every location and fact natural key with its ``id_name`` and hashed ``id``."""
    points_df = readings.select(*POINT_COLUMNS).distinct()
    location_keys_df = points_df.withColumns(
        {"id_name": lit("location_id"), "id": location_id()}
    )
    fact_keys_df = (
        readings.select(*POINT_COLUMNS, epoch_hour("dt").alias("epoch_hour"))
        .distinct()
        .select(
            *POINT_COLUMNS,
            date_id(utc_date(col("epoch_hour") * HOUR)).alias("date_id"),
            hour_of_day("epoch_hour").alias("hour"),
        )
        .withColumns({"id_name": lit("fact_id"), "id": fact_id(location=location_id())})
    )
    return fact_keys_df.unionByName(location_keys_df, allowMissingColumns=True)


def find_colliding_keys(keys_df: DataFrame) -> DataFrame:
    """Return the rows of :func:`hashed_keys` whose hashed ID collides with another key's."""
    keys_per_id = count("*").over(Window.partitionBy("id", "id_name"))
    return (
        keys_df.withColumn("sharing", keys_per_id)
        .filter(col("sharing") > 1)
        .drop("sharing")
    )


def summarize_collisions(keys_df: DataFrame, collisions_df: DataFrame) -> DataFrame:
    """Count natural keys, distinct IDs and hash collisions for each ID type."""
    id_types_df = keys_df.sparkSession.sql(
        "VALUES ('location_id'), ('fact_id') AS kinds(id_name)"
    )
    totals_df = keys_df.groupBy("id_name").agg(count("*").alias("natural_keys"))
    collision_counts_df = collisions_df.groupBy("id_name").agg(
        count_distinct("id").alias("shared_ids"), count("*").alias("affected_keys")
    )
    counts_df = (
        id_types_df.join(totals_df, "id_name", "left")
        .join(collision_counts_df, "id_name", "left")
        .fillna(0)
    )
    return counts_df.selectExpr(
        "id_name",
        "natural_keys",
        "natural_keys - affected_keys + shared_ids AS distinct_ids",
        "shared_ids",
        "affected_keys",
    )

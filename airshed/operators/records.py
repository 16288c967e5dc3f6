"""Parsing of staged JSON records into typed, rounded lake readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    ltrim,
    split,
    struct,
    when,
)

from airshed.functions.clock import MAX_SECONDS
from airshed.functions.columns import with_pushdown_barrier
from airshed.functions.numbers import parse_decimal, round_for_storage
from airshed.functions.payloads import parse_array, parse_object
from airshed.schemas import (
    POINT_COLUMNS,
    POLLUTANTS,
    READING_COLUMNS,
    READING_KEY,
    fields_ddl,
    json_name,
)

# Columns identifying the source of a fetched reading. Higher values are newer.
PROVENANCE_COLUMNS = ("response_id", "position")
# Matches the start of a file containing a single JSON array.
JSON_ARRAY_START_PATTERN = r"\A\s*\["

_DOUBLE_COLUMNS = (*POINT_COLUMNS, *POLLUTANTS)
_INTEGER_COLUMNS = ("dt", "aqi_level", *PROVENANCE_COLUMNS)


def split_json_arrays(
    files: DataFrame, name: str = "file_id", text: str = "json_text"
) -> DataFrame:
    """Split each file's JSON array into raw records with ``file`` and ``text`` columns.

    A file that isn't a valid array yields one row with its full text and ``file_readable`` false.
    """
    return _explode_records(files, name, text, parse_array(col(text)))


def split_json_files(files: DataFrame) -> DataFrame:
    """Split files like :func:`split_json_arrays`, but also accept JSON Lines in ``text``."""
    text = ltrim("text", lit("\N{BYTE ORDER MARK}"))
    lines = F.filter(split(text, "[\r\n]"), lambda line: line.rlike(r"\S"))
    records = when(text.rlike(JSON_ARRAY_START_PATTERN), parse_array(text)).otherwise(
        lines
    )
    return _explode_records(files, "file", "text", records)


def _explode_records(
    files: DataFrame, name: str, text: str, records: Column
) -> DataFrame:
    record_arrays = files.withColumn("records", with_pushdown_barrier(records)).select(
        col(name).cast("string").alias("file"),
        coalesce("records", array(text)).alias("records"),
        col("records").isNotNull().alias("file_readable"),
    )
    return record_arrays.select(
        "file", explode("records").alias("text"), "file_readable"
    )


def _parse_numeric_field(name: str) -> Column:
    """Parse a ``record`` field containing a JSON number or a decimal string."""
    return parse_decimal(col("record")[json_name(name)], allow_exponent=True)


def parse_record_values(records: DataFrame) -> DataFrame:
    """Parse records from readable files into unrounded numeric columns for validation."""
    record = parse_object(
        col("text"), fields_ddl(map(json_name, READING_COLUMNS), "STRING")
    )
    parsed = records.filter("file_readable").select(
        with_pushdown_barrier(record).alias("record")
    )
    return parsed.select(
        *(_parse_numeric_field(name).alias(name) for name in READING_COLUMNS)
    )


def timestamp_reject_reason() -> Column:
    """Return the rejection reason for ``dt``, or null. Any representable timestamp is accepted."""
    in_range = col("dt").between(-MAX_SECONDS, MAX_SECONDS)
    return when(col("dt").isNull(), "no_time").when(~in_range, "time_out_of_range")


def parse_typed_records(records: DataFrame) -> DataFrame:
    """Parse records into rounded readings. Rejected records get a ``reason`` and keep their raw text.

    Unparseable values become null. Only records without a valid time or position are rejected.
    """
    schema = f"{fields_ddl(_INTEGER_COLUMNS, 'BIGINT')}, {fields_ddl(map(json_name, _DOUBLE_COLUMNS), 'STRING')}"
    record = when(col("file_readable"), parse_object(col("text"), schema))
    reason = (
        when(~col("file_readable"), "unreadable_file")
        .when(col("record").isNull(), "unreadable_record")
        .when(timestamp_reject_reason().isNotNull(), timestamp_reject_reason())
        .when(col("lat").isNull() | col("lon").isNull(), "no_position")
    )
    typed_columns = {name: col("record")[name] for name in _INTEGER_COLUMNS}
    typed_columns |= {name: _parse_numeric_field(name) for name in _DOUBLE_COLUMNS}
    return (
        round_readings(
            records.withColumn("record", with_pushdown_barrier(record)).withColumns(
                typed_columns
            )
        )
        .withColumn("reason", reason)
        .withColumn("text", when(col("reason").isNotNull(), col("text")))
        .select(*READING_COLUMNS, *PROVENANCE_COLUMNS, "file", "reason", "text")
    )


def get_rejected_records(typed_records: DataFrame) -> DataFrame:
    """Return ``file``, ``reason`` and ``text`` for records rejected by :func:`parse_typed_records`."""
    return typed_records.filter(col("reason").isNotNull()).select(
        "file", "reason", "text"
    )


def round_readings(readings: DataFrame) -> DataFrame:
    """Round coordinates and pollutant values to the lake's storage precision."""
    return readings.withColumns(
        {name: round_for_storage(name) for name in _DOUBLE_COLUMNS}
    )


def deduplicate_by_latest_response(readings: DataFrame) -> DataFrame:
    """Deduplicate by time and point, keeping the last occurrence in the latest response."""
    value_columns = [name for name in READING_COLUMNS if name not in READING_KEY]
    latest = F.max(struct(*PROVENANCE_COLUMNS, *value_columns)).alias("newest")
    grouped = readings.groupBy(*READING_KEY).agg(latest)
    return grouped.select(*READING_KEY, *(f"newest.{name}" for name in value_columns))

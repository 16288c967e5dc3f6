"""Test helpers for building small synthetic tables and collecting and comparing results."""

import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from airshed import schemas
from airshed.sources.tables import LANDED_TABLE_SCHEMAS

HOUR = 3600
DAY = 86400
# 2025-06-07 00:00 UTC, a Saturday.
START_EPOCH_SECONDS = 1749254400
START_DAY = START_EPOCH_SECONDS // DAY


def at(hours=0.0, seconds=0.0):
    """Return the UTC datetime at the given offset from ``START_EPOCH_SECONDS``."""
    return datetime.fromtimestamp(START_EPOCH_SECONDS, UTC) + timedelta(
        hours=hours, seconds=seconds
    )


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts and a DDL schema. Missing keys become null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def table(spark, schema, rows):
    """Build a DataFrame from dicts and a DDL schema. Missing keys become null."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_reading(hour=0, pm2_5=10.0, **values):
    """Build a lake row timestamped ``hour`` hours after ``START_EPOCH_SECONDS``."""
    row = {
        "load_id": 1,
        "dt": START_EPOCH_SECONDS + round(hour * HOUR),
        "lat": 21.75,
        "lon": 105.0,
    }
    return row | {"pm2_5": pm2_5} | values


def lake_rows(spark, rows):
    return table(spark, schemas.LAKE_READING_SCHEMA, rows)


def make_log_row(uid="1", hour=0.0, aqi="50", **values):
    """Build a station log row."""
    row = {
        "uid": uid,
        "lat": 21.0,
        "lon": 105.0,
        "measured_at": at(hour),
        "station": "Mill",
    }
    return row | {"aqi": aqi} | values


def make_log_df(spark, rows):
    return table(spark, schemas.STATION_READING_SCHEMA, rows)


def entry(hour=0, pm2_5=10.0, level=2, **components):
    """Build one ``list`` entry of a grid provider response."""
    values = {"pm2_5": pm2_5, **components}
    return {
        "dt": START_EPOCH_SECONDS + round(hour * HOUR),
        "main": {"aqi": level},
        "components": values,
    }


def make_response(response_id=1, entries=(), hours=(0, 24), **values):
    """Build a landed grid provider response."""
    return {
        "response_id": response_id,
        "lat": 21.75,
        "lon": 105.0,
        "window_start": START_EPOCH_SECONDS + round(hours[0] * HOUR),
        "window_end": START_EPOCH_SECONDS + round(hours[1] * HOUR),
        "fetched_at": at(hours[1], seconds=response_id),
        "status_code": 200,
        "body": json.dumps({"list": list(entries)}),
    } | values


def responses(spark, rows):
    return table(spark, schemas.HISTORY_RESPONSE_SCHEMA, rows)


def make_poll_item(uid=1, aqi="57", hour=0.0, **values):
    """Build one station record of a station provider poll."""
    station = {"name": "Mill", "time": at(hour).isoformat()}
    return {
        "uid": uid,
        "lat": 21.0,
        "lon": 105.0,
        "aqi": aqi,
        "station": station,
    } | values


def make_poll(poll_id=1, items=(), **values):
    """Build a landed poll for the ``north`` feed."""
    feed_bounds = {
        "feed": "north",
        "lat1": 16.0,
        "lon1": 102.0,
        "lat2": 23.0,
        "lon2": 110.0,
    }
    body = json.dumps({"status": "ok", "data": list(items)})
    return (
        feed_bounds
        | {"poll_id": poll_id, "polled_at": at(), "status_code": 200, "body": body}
        | values
    )


def polls(spark, rows):
    return table(spark, schemas.STATION_POLL_SCHEMA, rows)


def make_message(uid=1, hour=0.0, aqi="50", sent=None, **fields):
    """Build a topic message for a reading at ``hour``, sent at hour ``sent`` (default ``hour``)."""
    value = {
        "uid": uid,
        "lat": 21.0,
        "lon": 105.0,
        "aqi": aqi,
        "time": at(hour).isoformat(),
    }
    return raw_message(
        json.dumps(value | fields).encode(), hour if sent is None else sent
    )


def raw_message(value, sent=0.0, key=b"1"):
    return {"msg_partition": 0, "sent_at": at(sent), "msg_key": key, "msg_value": value}


def make_messages_df(spark, rows, first_offset=0):
    rows_with_offsets = (
        {"msg_offset": offset} | row for offset, row in enumerate(rows, first_offset)
    )
    return table(spark, schemas.MESSAGE_SCHEMA, rows_with_offsets)


def delete_last_commit(checkpoint):
    """Delete the last checkpoint commit to simulate a crash right after a micro-batch write."""
    commits_dir = Path(checkpoint.path, "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink(missing_ok=True)


def records(df):
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def _null_safe_sort_key(row):
    """Return a sort key that tolerates nulls and floating-point error, ignoring list values."""
    sortable_values = (value for value in row if not isinstance(value, list))
    return [
        (x is not None, round(x, 6) if isinstance(x, float) else x)
        for x in sortable_values
    ]


def values(df, *columns):
    """Collect the given columns (default all) as sorted tuples, or scalars for a single column."""
    selected_df = df.select(*columns) if columns else df
    tuples = sorted(
        (tuple(row.values()) for row in records(selected_df)), key=_null_safe_sort_key
    )
    return [row[0] for row in tuples] if len(selected_df.columns) == 1 else tuples


def evaluate_expression(spark, expression, data_type, inputs):
    """Evaluate an expression on column ``x`` for each of ``inputs``, preserving input order."""
    input_df = table(
        spark, f"n INT, x {data_type}", ({"n": n, "x": x} for n, x in enumerate(inputs))
    )
    result_df = (
        input_df.repartition(1)
        .select("n", expression.alias("y"))
        .sortWithinPartitions("n")
    )
    return [row["y"] for row in records(result_df)]


def assert_same_rows(actual, expected):
    """Assert that two collections of tuples match in any order, with a 1e-9 float tolerance."""
    actual = sorted(actual, key=_null_safe_sort_key)
    expected = sorted(expected, key=_null_safe_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_values = (
                pytest.approx(x, 1e-9, 1e-9) if type(x) is float else x
                for x in expected_row
            )
            assert actual_row == tuple(approx_values)


def run_duckdb_sql(data_dir, query):
    """Run a DuckDB query on the landed tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in LANDED_TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return _convert_timestamps_to_utc(connection.sql(query).to_arrow_table())


def _convert_timestamps_to_utc(arrow_table):
    utc_type = pa.timestamp("us", "UTC")
    columns = (
        col.cast(utc_type) if pa.types.is_timestamp(col.type) else col
        for col in arrow_table.columns
    )
    return pa.table(dict(zip(arrow_table.column_names, columns)))


def assert_matches_sql(arrow_table, data_dir, query):
    """Assert that an Arrow table has the same schema and rows as a DuckDB query on ``data_dir``."""
    actual = _convert_timestamps_to_utc(arrow_table)
    expected = run_duckdb_sql(data_dir, query)
    actual_schema, expected_schema = (
        from_arrow_schema(tbl.schema).simpleString() for tbl in (actual, expected)
    )
    assert actual_schema == expected_schema
    assert_same_rows(*(zip(*tbl.to_pydict().values()) for tbl in (actual, expected)))


def great_circle_km(point_a, point_b):
    """Return the haversine distance in km between two (lat, lon) pairs."""
    (lat1, lon1), (lat2, lon2) = (
        map(math.radians, point) for point in (point_a, point_b)
    )
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term))


def find_connected_components(nodes, get_neighbours):
    """Return the connected components of ``nodes``, ignoring neighbours outside ``nodes``."""
    unvisited, components = set(nodes), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            new_neighbours = unvisited.intersection(get_neighbours(node))
            unvisited -= new_neighbours
            component += new_neighbours
        components.append(component)
    return components


def murmur3(*parts):
    """Return the signed 32-bit Murmur3 hash (seed 42), chained over little-endian byte strings."""
    mask, state = 0xFFFFFFFF, 42

    def rotate_left(value, bits):
        return (value << bits | (value & mask) >> (32 - bits)) & mask

    for data in parts:
        for offset in range(0, len(data), 4):
            word = int.from_bytes(data[offset : offset + 4], "little")
            state ^= rotate_left(word * 0xCC9E2D51, 15) * 0x1B873593 & mask
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) & mask
        state ^= len(data)
        for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
            state = (state ^ state >> shift) * factor & mask
    return state - (state >> 31 << 32)

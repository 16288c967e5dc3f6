"""Column groups and explicit schemas as Spark DDL strings. The library never infers a schema."""

from collections.abc import Iterable

POINT_COLUMNS = ("lat", "lon")
READING_KEY = ("dt", *POINT_COLUMNS)
POLLUTANTS = ("co", "nitric_oxide", "no2", "o3", "so2", "pm2_5", "pm10", "nh3")
READING_COLUMNS = (*READING_KEY, *POLLUTANTS, "aqi_level")
FACT_POLLUTANTS = ("pm2_5", "pm10", "o3", "so2", "no2", "co")
DAILY_MEAN_COLUMNS = {
    f"daily_avg_{measure}": measure for measure in ("aqi", *FACT_POLLUTANTS)
}
STATION_COLUMNS = ("uid", "lat", "lon", "aqi", "measured_at", "station")
MESSAGE_KEY = ("msg_partition", "msg_offset")


def json_name(column: str) -> str:
    """Return a column's provider JSON field name. Nitric oxide maps to ``no``, an SQL keyword."""
    return "no" if column == "nitric_oxide" else column


def fields_ddl(names: Iterable[str], data_type: str) -> str:
    """Build the DDL for columns that share a data type."""
    return ", ".join(f"`{name}` {data_type}" for name in names)


READING_SCHEMA = f"dt BIGINT, {fields_ddl((*POINT_COLUMNS, *POLLUTANTS), 'DOUBLE')}, aqi_level BIGINT"
LAKE_READING_SCHEMA = f"load_id BIGINT, {READING_SCHEMA}"

LINEAGE_SCHEMA = """
    load_id BIGINT, feature_name STRING, feature_version STRING, source_name STRING,
    destination STRING, job_name STRING, description STRING, code_uri STRING, executed_at TIMESTAMP
"""
HISTORY_RESPONSE_SCHEMA = """
    response_id BIGINT, lat DOUBLE, lon DOUBLE, window_start BIGINT, window_end BIGINT,
    fetched_at TIMESTAMP, status_code INT, retry_after INT, body STRING
"""
STAGED_FILE_SCHEMA = "file_id BIGINT, written_at TIMESTAMP, json_text STRING"
STATION_POLL_SCHEMA = """
    poll_id BIGINT, feed STRING, lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE,
    polled_at TIMESTAMP, status_code INT, body STRING
"""
MESSAGE_SCHEMA = """
    msg_offset BIGINT, msg_partition INT, sent_at TIMESTAMP, msg_key BINARY, msg_value BINARY
"""
STATION_READING_SCHEMA = """
    uid STRING, lat DOUBLE, lon DOUBLE, aqi STRING, measured_at TIMESTAMP, station STRING
"""
STORM_FIX_SCHEMA = """
    observed_at TIMESTAMP, storm_id STRING, lon DOUBLE, lat DOUBLE,
    wind_speed DOUBLE, amplitude DOUBLE, area DOUBLE
"""

VERDICT_SCHEMA = """
    suite STRING, rule STRING, row_count BIGINT, null_count BIGINT, unexpected_count BIGINT,
    success BOOLEAN, suite_success BOOLEAN
"""

DIM_LOCATION_SCHEMA = "lat DOUBLE, lon DOUBLE, location_id INT"
DIM_DATE_SCHEMA = (
    "date DATE, year INT, month INT, day INT, date_id BIGINT, day_of_week INT"
)
FACT_SCHEMA = f"""
    date_id BIGINT, hour INT, location_id INT, {fields_ddl(FACT_POLLUTANTS, "DOUBLE")},
    aqi DOUBLE, aqi_level BIGINT, fact_id INT, dt BIGINT, lat DOUBLE, lon DOUBLE
"""
DAILY_AVG_SCHEMA = f"""
    date_id BIGINT, location_id INT, lat DOUBLE, lon DOUBLE, readings BIGINT,
    {fields_ddl(DAILY_MEAN_COLUMNS, "DOUBLE")}, run_number INT
"""

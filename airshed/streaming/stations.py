"""Per-station streaming views: latest reading, six-hour statistics, sessions and exceedances.

State is bounded to one row per station, or to what is needed for the last six hours.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, session_window, struct, window
from pyspark.sql.streaming import StreamingQuery

from airshed.operators.messages import LIVE_HOURS, decode_messages
from airshed.operators.stations import (
    compute_aqi_baselines,
    get_numeric_readings,
    parse_numeric_aqi,
)
from airshed.schemas import MESSAGE_KEY
from airshed.session import configured
from airshed.sources.files import Folder
from airshed.sources.sinks import (
    AppendTable,
    MicroBatch,
    LatestStateTable,
    UpsertTable,
    bind_to_checkpoint,
)
from airshed.sources.tables import Table
from airshed.streaming.ingest import deduplicate_on_time_messages
from airshed.streaming.runner import DEFAULT_INTERVAL, start_foreach_batch


def latest_table(folder: Folder) -> LatestStateTable:
    """Return the sink table for :func:`start_latest_readings`."""
    schema = "uid STRING, measured_at TIMESTAMP, aqi DOUBLE, lat DOUBLE, lon DOUBLE, station STRING"
    return LatestStateTable(folder, schema, ["uid"])


def start_latest_readings(
    messages: DataFrame,
    table: LatestStateTable,
    checkpoint: Folder,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain each station's latest reading. Revisions replace it; older, late readings don't.

    Readings with ``measured_at`` after ``sent_at`` are ignored, since a single bad timestamp would
    otherwise block further updates for the station.
    """
    latest_reading = F.max(
        struct("measured_at", "sent_at", *MESSAGE_KEY, "aqi", "lat", "lon", "station")
    )
    latest_df = (
        get_numeric_readings(decode_messages(messages))
        .filter(col("measured_at") <= col("sent_at"))
        .groupBy("uid")
        .agg(latest_reading.alias("last"))
        .select("uid", "last.*")
        .drop("sent_at", *MESSAGE_KEY)
    )
    return start_foreach_batch(
        latest_df, table.write, checkpoint, interval, mode="update"
    )


def sliding_table(folder: Folder) -> UpsertTable:
    """Return the sink table for :func:`start_sliding_statistics`."""
    schema = """
        uid STRING, window_start TIMESTAMP, window_end TIMESTAMP, readings BIGINT,
        mean_aqi DOUBLE, min_aqi DOUBLE, max_aqi DOUBLE
    """
    return UpsertTable(folder, schema, ["uid", "window_start"], dated_by="window_start")


def start_sliding_statistics(
    messages: DataFrame,
    table: UpsertTable,
    checkpoint: Folder,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain per-station AQI statistics over six-hour windows that slide hourly."""
    window_stats = (
        deduplicate_on_time_messages(
            get_numeric_readings(decode_messages(messages)), "uid", "aqi"
        )
        .groupBy("uid", window("measured_at", f"{LIVE_HOURS} hours", "1 hour"))
        .agg(
            count("*").alias("readings"),
            avg("aqi").alias("mean_aqi"),
            F.min("aqi").alias("min_aqi"),
            F.max("aqi").alias("max_aqi"),
        )
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
        .drop("window")
    )
    return start_foreach_batch(
        window_stats, table.write, checkpoint, interval, mode="update"
    )


def session_table(folder: Folder) -> AppendTable:
    """Return the sink table for :func:`start_sessions`."""
    schema = "uid STRING, first_at TIMESTAMP, last_at TIMESTAMP, readings BIGINT"
    return AppendTable(folder, schema, dated_by="last_at")


def start_sessions(
    messages: DataFrame,
    closed: AppendTable,
    checkpoint: Folder,
    interval: str = DEFAULT_INTERVAL,
    gap_hours: int = 2,
) -> StreamingQuery:
    """Sessionize readings by station, appending each session once no on-time reading can extend it.

    A gap of ``gap_hours`` or more starts a new session. See :func:`get_all_sessions` for open ones.
    """
    # Subtract a microsecond because Spark also merges readings exactly one gap apart.
    gap = f"{gap_hours * 3_600_000_000 - 1} microseconds"
    sessions = (
        deduplicate_on_time_messages(
            decode_messages(messages).filter(col("uid").isNotNull()), "uid"
        )
        .groupBy("uid", session_window("measured_at", gap))
        .agg(
            F.min("measured_at").alias("first_at"),
            F.max("measured_at").alias("last_at"),
            count("*").alias("readings"),
        )
        .drop("session_window")
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        bind_to_checkpoint(closed.folder, batch)
        closed.write(batch_df, batch)

    # Merge locally to limit skew: high-volume stations shuffle sessions instead of readings.
    local_merge_conf = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    with configured(messages.sparkSession, local_merge_conf):
        return start_foreach_batch(sessions, write_batch, checkpoint, interval)


def get_all_sessions(closed: AppendTable, checkpoint: Folder) -> DataFrame:
    """Return closed sessions and open ones from the state store, as of the last committed batch."""
    committed_ids = [
        int(name) for name in (checkpoint / "commits").names() if name.isdigit()
    ]
    if not committed_ids:
        return closed.read()
    # Operators are numbered from the sink, so 0 is the session window.
    last_batch_id = max(committed_ids)
    state = checkpoint.spark.read.load(
        checkpoint.path, "statestore", operatorId=0, batchId=last_batch_id
    )
    open_sessions = state.selectExpr(
        "key.uid",
        "value.min AS first_at",
        "value.max AS last_at",
        "value.count AS readings",
    )
    return (
        closed.with_batches()
        .filter(col("batch") <= last_batch_id)
        .drop("batch")
        .unionByName(open_sessions)
    )


def excess_table(folder: Folder) -> AppendTable:
    """Return the sink table for :func:`start_baseline_excesses`."""
    schema = """
        msg_partition INT, msg_offset BIGINT, uid STRING, measured_at TIMESTAMP, aqi DOUBLE,
        baseline_aqi DOUBLE
    """
    return AppendTable(folder, schema, dated_by="measured_at")


def start_baseline_excesses(
    messages: DataFrame,
    log: DataFrame,
    table: AppendTable,
    checkpoint: Folder,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Append each message whose AQI exceeds its station's baseline from the historical ``log``.

    Baselines are computed on the first start and stored with the checkpoint. The join runs as a
    batch query, so Spark broadcasts a side only if it is small and splits skewed station keys.
    """
    baseline_table = Table(checkpoint / "baselines", "uid STRING, baseline_aqi DOUBLE")
    if not (baseline_table.folder / "_LEARNED").exists():
        baseline_table.overwrite(compute_aqi_baselines(log))
        baseline_table.folder.mark("_LEARNED")
    baselines = baseline_table.read()

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        exceedances = batch_df.join(baselines, "uid").filter(
            col("aqi") > col("baseline_aqi")
        )
        table.write(exceedances, batch)

    readings = parse_numeric_aqi(decode_messages(messages))
    return start_foreach_batch(
        readings.select(*MESSAGE_KEY, "uid", "measured_at", "aqi"),
        write_batch,
        checkpoint,
        interval,
    )

"""Alerts raised when a station's AQI becomes unhealthy and cleared when it is moderate or better.

An on-time reading can arrive up to six hours late and change an alert's start or end. Watermarked
state holds those hours of readings, keyed by station and ten-minute bucket to spread high-volume
stations across tasks. Each updated bucket (``chunk``) is reduced to its transitions (``turns``):
the readings at which the AQI became unhealthy or recovered, each with the peak AQI until the next
transition. Alerts are recomputed only for stations with updated buckets.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    floor,
    get,
    inline,
    size,
    sort_array,
    struct,
    transform,
    unix_seconds,
    when,
    window,
    zip_with,
)
from pyspark.sql.streaming import StreamingQuery

from airshed.functions.aqi import MODERATE, UNHEALTHY
from airshed.functions.clock import HOUR, MINUTE
from airshed.functions.columns import let
from airshed.operators.messages import LIVE_HOURS, decode_messages, is_timely
from airshed.operators.stations import get_numeric_readings
from airshed.session import cached
from airshed.sources.files import Folder
from airshed.sources.sinks import (
    AppendTable,
    MicroBatch,
    LatestStateTable,
    bind_to_checkpoint,
)
from airshed.streaming.runner import DEFAULT_INTERVAL, start_foreach_batch

_CHUNK_SECONDS = 10 * MINUTE

_ALERT_SCHEMA = "raised_at TIMESTAMP, cleared_at TIMESTAMP, peak_aqi DOUBLE"
_STATION_STATE_SCHEMA = f"""
    uid STRING, turns ARRAY<STRUCT<measured_at TIMESTAMP, aqi DOUBLE>>,
    alerts ARRAY<STRUCT<{_ALERT_SCHEMA}>>
"""


@dataclass(frozen=True)
class AlertTable:
    """A stream's finalized alerts, plus per-station state for alerts that may still change."""

    folder: Folder

    def read(self) -> DataFrame:
        """Return one row per alert. Open alerts have a null ``cleared_at``."""
        finalized = self._final.read()
        recent = self._stations.read().select("uid", inline("alerts"))
        return finalized.unionByName(
            recent.join(finalized, ["uid", "raised_at"], "left_anti")
        )

    def write(self, buckets: DataFrame, batch: MicroBatch) -> None:
        """Merge the transitions from a micro-batch's updated buckets and recompute alerts."""
        bind_to_checkpoint(self.folder, batch)
        updates = buckets.groupBy("uid").agg(
            collect_list("chunk").alias("chunks"),
            flatten(collect_list("turns")).alias("new"),
        )
        unchanged = F.filter(
            "turns", lambda t: ~array_contains("chunks", _time_bucket(t))
        )
        transitions = sort_array(concat(coalesce(unchanged, array()), "new"))
        # On-time readings can no longer arrive for buckets before this one.
        cutoff = array_max("chunks") - LIVE_HOURS * HOUR // _CHUNK_SECONDS
        stations = updates.join(self._stations.before(batch), "uid", "left").select(
            "uid",
            _find_transitions(
                F.filter(transitions, lambda t: _time_bucket(t) < cutoff)
            ).alias("settled"),
            F.filter(transitions, lambda t: _time_bucket(t) >= cutoff).alias(
                "unsettled"
            ),
        )
        with cached(stations):
            finalized = stations.select("uid", inline(_build_alerts(col("settled"))))
            self._final.write(finalized.filter("cleared_at IS NOT NULL"), batch)
            retained = concat(F.slice("settled", -1, 1), "unsettled")
            new_state = stations.select(
                "uid", retained, _build_alerts(_find_transitions(retained))
            )
            self._stations.write(new_state.toDF("uid", "turns", "alerts"), batch)

    @property
    def _final(self) -> AppendTable:
        return AppendTable(
            self.folder / "final", f"uid STRING, {_ALERT_SCHEMA}", dated_by="cleared_at"
        )

    @property
    def _stations(self) -> LatestStateTable:
        return LatestStateTable(
            self.folder / "stations", _STATION_STATE_SCHEMA, ["uid"]
        )


def start_alerts(
    messages: DataFrame,
    table: AlertTable,
    checkpoint: Folder,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain the alert table from on-time messages, which must arrive in send order."""
    readings = col("readings")
    buckets = (
        get_numeric_readings(decode_messages(messages).filter(is_timely()))
        .select("uid", "measured_at", struct("measured_at", "aqi").alias("reading"))
        .withWatermark("measured_at", f"{LIVE_HOURS} hours 1 second")
        .groupBy("uid", window("measured_at", f"{_CHUNK_SECONDS} seconds"))
        .agg(collect_set("reading").alias("readings"))
        .select(
            "uid",
            _time_bucket(readings[0]),
            _find_transitions(_filter_threshold_readings(readings)),
        )
        .toDF("uid", "chunk", "turns")
    )
    return start_foreach_batch(
        buckets, table.write, checkpoint, interval, mode="update"
    )


def _time_bucket(reading: Column) -> Column:
    return floor(unix_seconds(reading.measured_at) / _CHUNK_SECONDS)


def _is_unhealthy(reading: Column) -> Column:
    return reading.aqi >= UNHEALTHY.index_low


def _filter_threshold_readings(readings: Column) -> Column:
    """Sort by time and keep each timestamp's highest AQI, unless it lies between the thresholds."""

    def filter_sorted(ordered: Column) -> Column:
        def should_keep(reading: Column, index: Column) -> Column:
            is_highest = ~reading.measured_at.eqNullSafe(
                get(ordered, index + 1).measured_at
            )
            return is_highest & (
                _is_unhealthy(reading) | (reading.aqi <= MODERATE.index_high)
            )

        return F.filter(ordered, should_keep)

    return let(sort_array(readings), filter_sorted)


def _find_transitions(readings: Column) -> Column:
    """Return the first reading of each unhealthy or healthy run, with the run's peak AQI."""

    def collapse_runs(ordered: Column) -> Column:
        def run_start_index(reading: Column, index: Column) -> Column:
            was_unhealthy = _is_unhealthy(get(ordered, index - 1))
            return when(~was_unhealthy.eqNullSafe(_is_unhealthy(reading)), index)

        def summarize_run(start: Column, next_start: Column) -> Column:
            run = F.slice(
                ordered, start + 1, coalesce(next_start, size(ordered)) - start
            )
            return get(ordered, start).withField("aqi", array_max(run.aqi))

        run_starts = array_compact(transform(ordered, run_start_index))
        return let(
            run_starts, lambda arr: zip_with(arr, _drop_first(arr), summarize_run)
        )

    return let(readings, collapse_runs)


def _build_alerts(transitions: Column) -> Column:
    """Build an alert for each unhealthy transition, cleared by the next transition if any."""

    def to_alert(start: Column, end: Column) -> Column:
        bounds = start.measured_at.alias("raised_at"), end.measured_at.alias(
            "cleared_at"
        )
        return when(_is_unhealthy(start), struct(*bounds, start.aqi.alias("peak_aqi")))

    return array_compact(
        let(transitions, lambda arr: zip_with(arr, _drop_first(arr), to_alert))
    )


def _drop_first(items: Column) -> Column:
    return F.slice(items, 2, size(items))

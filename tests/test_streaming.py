"""Streaming jobs on late, duplicate and malformed input, with restarts and micro-batch replays."""

import json
import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from airshed import schemas
from airshed.jobs.stations import backfill_station_log
from airshed.session import configured
from airshed.sources.connector import open_external_table
from airshed.sources.lake import Lake
from airshed.sources.sinks import AppendTable, MicroBatch, LatestStateTable
from airshed.sources.tables import Table
from airshed.sources.topic import FolderTopic
from airshed.sources.warehouse import Warehouse
from airshed.streaming import alerts, grid, health, ingest, stations
from airshed.streaming.runner import TRIGGER_ONCE
from tests import support
from tests.support import (
    at,
    delete_last_commit,
    make_poll_item,
    lake_rows,
    make_log_row,
    make_message,
    make_poll,
    raw_message,
    make_reading,
    values,
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def deliver(spark, home):
    """Return a helper that runs a job on each message batch in turn, then replays the last micro-batch."""
    topic, published = FolderTopic(home / "topic"), []

    def run(start_query, *args, batches):
        for batch in batches:
            topic.publish(
                support.make_messages_df(spark, batch, first_offset=len(published))
            )
            published.extend(batch)
            query = start_query(
                topic.stream(), *args, home / "checkpoint", TRIGGER_ONCE
            )
            query.awaitTermination()
        delete_last_commit(home / "checkpoint")
        start_query(
            topic.stream(), *args, home / "checkpoint", TRIGGER_ONCE
        ).awaitTermination()
        return query

    return run


def test_consumer_writes_each_message_exactly_once(home, deliver):
    table = ingest.station_table(home / "log")
    first = [make_message(1), make_message(1), raw_message(None)]
    second = [make_message(2, -9000, sent=1)]
    deliver(ingest.start_consumer, table, batches=[first, second])
    assert values(table.read(), "uid") == [None, "1", "1", "2"]


def test_new_checkpoint_appends_to_station_table(spark, home):
    table = ingest.station_table(home / "log")
    for uid in ("1", "2"):
        topic = FolderTopic(home / f"topic{uid}")
        topic.publish(support.make_messages_df(spark, [make_message(uid)]))
        query = ingest.start_consumer(
            topic.stream(), table, home / f"checkpoint{uid}", "0 seconds"
        )
        query.processAllAvailable()
        query.stop()
    assert values(table.read(), "uid") == ["1", "2"]


def test_feeds_are_ingested_exactly_once_despite_producer_replay(spark, home):
    feeds = [
        Table(home / name, schemas.STATION_POLL_SCHEMA) for name in ("north", "south")
    ]
    topic = FolderTopic(home / "topic")
    table = ingest.station_table(home / "log")

    def process_available():
        streams = [feed.stream() for feed in feeds]
        ingest.start_producer(
            streams, topic, home / "producer", TRIGGER_ONCE
        ).awaitTermination()
        ingest.start_consumer(
            topic.stream(), table, home / "consumer", TRIGGER_ONCE
        ).awaitTermination()

    for index, feed in enumerate(feeds):
        feed.append(
            support.polls(
                spark,
                [
                    make_poll(
                        index,
                        [
                            make_poll_item(index),
                            make_poll_item(9),
                            make_poll_item(5, "-"),
                        ],
                    )
                ],
            )
        )
        process_available()
    delete_last_commit(home / "producer")
    process_available()
    assert values(table.read(), "uid") == ["0", "1", "9", "9"]
    with pytest.raises(ValueError, match="fed by a stream"):
        topic.publish(support.make_messages_df(spark, [make_message()]))


def test_every_message_is_routed_to_readings_or_dead_letter_table(home, deliver):
    # Synthetic invalid messages, keyed by the expected rejection reason.
    invalid_messages = {
        "empty": raw_message(b""),
        "malformed": raw_message(b'{"uid": 1'),
        "no_uid": raw_message(b"{}"),
        "bad_time": make_message(time="unknown", lat=None),
        "future_time": make_message(hour=0.001, sent=0, aqi="-"),
        "no_position": make_message(lon="105", aqi="-"),
        "bad_aqi": make_message(aqi="NaN"),
    }
    readings = ingest.station_table(home / "usable")
    dead_letters = ingest.set_aside_table(home / "dead")
    late_message = make_message(hour=-99, sent=0)
    batches = [[late_message], [*invalid_messages.values(), late_message]]
    deliver(ingest.start_dead_letter_split, readings, dead_letters, batches=batches)
    assert readings.read().count() == 2
    expected = sorted(
        (reason, message["msg_value"]) for reason, message in invalid_messages.items()
    )
    assert values(dead_letters.read(), "reason", "msg_value") == expected


def test_deduplication_keeps_readings_exactly_six_hours_old_and_evicts_state(
    home, deliver
):
    readings = ingest.station_table(home / "kept")
    dead_letters = ingest.set_aside_table(home / "aside")
    batches = [
        [make_message(1, 0), make_message(1, 6)],
        [make_message(1, 6)],
        [
            make_message(1, 0, sent=6),
            make_message(2, 0, sent=6),
            make_message(1, 0, "51", sent=6),
        ],
        [
            make_message(3, 0, sent=6.001),
            make_message(3, 9000, sent=7),
            make_message(4, 30),
        ],
        [make_message(4, 30, sent=31)],
    ]
    query = deliver(ingest.start_deduplication, readings, dead_letters, batches=batches)
    assert values(readings.read(), "uid", "measured_at", "aqi") == [
        ("1", at(0), "50"),
        ("1", at(0), "51"),
        ("1", at(6), "50"),
        ("2", at(0), "50"),
        ("4", at(30), "50"),
    ]
    assert values(dead_letters.read(), "reason") == ["future_time", "late"]
    assert json.loads(query.lastProgress.json)["stateOperators"][0]["numRowsTotal"] == 1


def test_latest_reading_applies_revisions_and_ignores_stale_or_invalid_messages(
    home, deliver
):
    table = stations.latest_table(home / "latest")
    first = [
        make_message(1, 5, "10"),
        make_message(2, 5, "10"),
        make_message(3, 5, "10"),
    ]
    second = [
        make_message(1, 5, "20", sent=6, lat=None),
        make_message(2, 4, "20", sent=6),
    ]
    second += [make_message(3, 9, "20", sent=6), make_message(3, 6, "-")]
    deliver(stations.start_latest_readings, table, batches=[first, second])
    expected = [("1", 20, None), ("2", 10, 21), ("3", 10, 21)]
    assert values(table.read(), "uid", "aqi", "lat") == expected


def test_upserts_are_compacted_so_readers_skip_old_batches(spark, home):
    table = LatestStateTable(home / "table", "k INT, v INT", ["k"], fold_every=2)
    batches = [
        (0, 1, 1),
        (1, 2, 2),
        (2, 1, None),
        (2, 1, None),
        (3, 3, 3),
        (4, 3, 4),
        (5, 4, 5),
    ]
    for batch_id, key, value in batches:
        updates_df = support.table(spark, table.schema, [{"k": key, "v": value}])
        table.write(updates_df, MicroBatch("query", batch_id))
    assert values(table.read()) == [(1, None), (2, 2), (3, 4), (4, 5)]
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "batch=4",
        "batch=5",
    }
    assert len(list(Path(table.folder.path).glob("*/batch=*"))) == 4


def test_small_batches_are_compacted_once_into_few_files(spark, home, stop_once):
    table = AppendTable(home / "table", "n INT, at TIMESTAMP", "at", fold_every=4)

    def write_batch(batch_id):
        batch_df = support.table(spark, table.schema, [{"n": batch_id, "at": at()}])
        table.write(batch_df, MicroBatch("query", batch_id))

    compacted_files = set()
    for batch_id in range(14):
        if batch_id == 8:
            with stop_once(Table, "overwrite"):
                write_batch(batch_id)
            assert values(table.read(), "n") == list(range(8))
        for _ in range(1 + batch_id % 4 // 3):
            write_batch(batch_id)
        assert compacted_files <= (
            compacted_files := set(
                Path(table.folder.path, "settled").rglob("*.parquet")
            )
        )
    day_df = table.read([at().date()])
    assert (values(day_df, "n"), len(day_df.inputFiles())) == (list(range(14)), 3 + 2)


def test_timestamps_outside_four_digit_years_do_not_fail_streams(spark, home, deliver):
    messages = [
        make_message(time="0001-01-01T00:00:00+07:00"),
        make_message(time="9999-12-31T23:00:00-07:00"),
    ]
    messages.append(make_message(time="0000-01-01T00:00:00+07:00"))
    cells = grid.cell_table(home / "cells")
    pairs = grid.pair_table(home / "pairs")
    deliver(grid.start_cell_index, cells, batches=[messages])
    assert values(cells.read(), "readings") == [1, 1, 1]

    lake = Lake(home / "lake")
    topic = FolderTopic(home / "topic")
    lake.append(
        lake_rows(
            spark, [make_reading(dt=dt, lat=21.0) for dt in (-62135622000, 36 * 10**15)]
        )
    )
    streams = topic.stream(), lake.stream()
    grid.start_grid_pairing(
        *streams, pairs, home / "pairing", TRIGGER_ONCE
    ).awaitTermination()
    assert values(pairs.read(), "msg_offset") == [0]

    log_table = ingest.station_table(home / "log")
    assert [
        backfill_station_log(topic.read(), log_table).count() for _ in range(2)
    ] == [3, 0]


def test_external_table_gets_each_message_exactly_once_after_partial_append(
    spark, home, deliver
):
    table = open_external_table(
        spark, (home / "log").path, ingest.EXTERNAL_STATION_READING_SCHEMA
    )
    table.append(support.make_log_df(spark, [make_log_row("0")]))
    deliver(
        ingest.start_outside_consumer,
        table,
        batches=[[make_message(1), raw_message(None)]],
    )
    files_before = set(table.read().inputFiles())
    topic = FolderTopic(home / "topic")
    topic.publish(support.make_messages_df(spark, [make_message(1)]))
    deliver(ingest.start_outside_consumer, table, batches=[[make_message(1)]])
    Path(
        max(set(table.read().inputFiles()) - files_before).removeprefix("file://")
    ).unlink()
    delete_last_commit(home / "checkpoint")
    deliver(ingest.start_outside_consumer, table, batches=[[make_message(2)]])
    assert values(table.read(), "uid") == [None, "0", "1", "1", "1", "2"]


def test_feed_health_distinguishes_dead_failing_and_silent_feeds(spark, home):
    feed = Table(home / "polls", schemas.STATION_POLL_SCHEMA)
    table = health.FeedHealth(home / "health")

    def process_available():
        health.start_feed_health(
            [feed.stream()], table, home / "monitor", TRIGGER_ONCE
        ).awaitTermination()

    initial_polls = [
        make_poll(1, polled_at=at(9), status_code=503),
        make_poll(2, [make_poll_item(1, "-")]),
    ]
    late_polls = [
        make_poll(3, [make_poll_item(1), make_poll_item(1)], feed="south"),
        make_poll(4, status_code=None),
    ]
    for polls in (initial_polls, late_polls):
        feed.append(support.polls(spark, polls))
        process_available()
    delete_last_commit(home / "monitor")
    process_available()
    assert values(table.read().drop("lat1", "lon1", "lat2", "lon2")) == [
        ("north", at(0), 2, 1, 1, 0, "silent"),
        ("north", at(9), 1, 1, 0, 0, "failing"),
        ("south", at(0), 1, 0, 0, 2, "delivering"),
        ("south", at(9), 0, 0, 0, 0, "dead"),
    ]
    assert values(table.failures.read(), "failure") == [
        "all_silent",
        "http_error",
        "timeout",
    ]


def test_upsert_table_rejects_different_checkpoint(home, deliver):
    table = stations.latest_table(home / "latest")
    deliver(stations.start_latest_readings, table, batches=[[make_message()]])
    stream = FolderTopic(home / "topic").stream()
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        stations.start_latest_readings(
            stream, table, home / "other", TRIGGER_ONCE
        ).awaitTermination()


def test_sliding_windows_include_late_reading(home, deliver):
    table = stations.sliding_table(home / "windows")
    batches = [
        [make_message(1, 6, "10")],
        [make_message(1, 6, " 10.0"), make_message(1, 1.5, "30", sent=7)],
    ]
    deliver(stations.start_sliding_statistics, table, batches=batches)
    assert values(table.read(), "window_start", "readings", "mean_aqi") == [
        *[(at(hour), 1, 30) for hour in range(-4, 1)],
        (at(1), 2, 20),
        *[(at(hour), 1, 10) for hour in range(2, 7)],
    ]


def test_late_reading_merges_two_sessions(home, deliver):
    closed_table = stations.session_table(home / "sessions")
    batches = [
        [make_message(1, 0), make_message(1, 3), make_message(1, 5)],
        [
            make_message(1, 1.5, sent=6),
            make_message(1, 3, "-", sent=6),
            make_message(2, 40),
        ],
        [make_message(2, 41)],
    ]
    deliver(stations.start_sessions, closed_table, batches=batches)
    expected_closed = [("1", at(0), at(3), 3), ("1", at(5), at(5), 1)]
    assert values(closed_table.read()) == expected_closed
    all_sessions_df = stations.get_all_sessions(closed_table, home / "checkpoint")
    assert values(all_sessions_df) == [*expected_closed, ("2", at(40), at(41), 2)]


def test_alerts_apply_late_readings_and_persist_through_inactivity(home, deliver):
    table = alerts.AlertTable(home / "alerts")
    first = [
        make_message("split", 0, "151"),
        make_message("split", 4, "300"),
        make_message("silent", 0, "160"),
    ]
    first += [make_message("revised", 0, "200"), make_message("revised", 1, "100")]
    deliver(alerts.start_alerts, table, batches=[first])
    assert values(table.read()) == [
        ("revised", at(0), at(1), 200),
        ("silent", at(0), None, 160),
        ("split", at(0), None, 300),
    ]

    batches = [
        [make_message("other", 7, "150"), make_message("silent", 1, "400", sent=7)],
        [
            make_message("split", 1, "90", sent=7),
            make_message("revised", 1, "101", sent=7),
        ],
        [make_message("other", 50, "10")],
        [make_message("other", 60, "10")],
        [make_message("silent", 70, "170"), make_message("silent", 71, "100")],
    ]
    deliver(alerts.start_alerts, table, batches=batches)
    assert values(table.read()) == [
        ("revised", at(0), None, 200),
        ("silent", at(0), at(71), 400),
        ("split", at(0), at(1), 151),
        ("split", at(4), None, 300),
    ]


def test_alerts_handle_out_of_order_readings_and_rewrite_only_changed_stations(
    spark, home, deliver
):
    rng = random.Random(1)
    table = alerts.AlertTable(home / "alerts")
    reading_keys = [(rng.choice("abc"), rng.randrange(600) / 32) for _ in range(900)]
    readings = [(*key, rng.choice([40, 120, 160, 200, 300])) for key in reading_keys]
    messages = [
        make_message(uid, hour, str(aqi), hour + rng.uniform(0, 6))
        for uid, hour, aqi in readings
    ]
    messages.sort(key=lambda message: message["sent_at"])
    batches = [
        messages[:300],
        messages[300:600],
        messages[600:],
        [make_message("d", 30)],
    ]
    deliver(alerts.start_alerts, table, batches=batches)

    expected, open_alerts = [], {}
    for (uid, hour), aqi in {
        (uid, hour): aqi for uid, hour, aqi in sorted(readings)
    }.items():
        if aqi >= 151 and uid not in open_alerts:
            expected.append(open_alerts.setdefault(uid, [uid, at(hour), None, aqi]))
        elif aqi <= 100 and uid in open_alerts:
            open_alerts.pop(uid)[2] = at(hour)
        elif uid in open_alerts:
            open_alerts[uid][3] = max(open_alerts[uid][3], aqi)
    assert values(table.read()) == list(map(tuple, expected))
    assert values(
        spark.read.parquet((table.folder / "stations/0/batch=3").path), "uid"
    ) == ["d"]


def test_baselines_are_not_recomputed_on_restart(spark, home, deliver):
    history_rows = [make_log_row("1", hour, str(hour + 1)) for hour in range(40)] * 2
    history_rows += [make_log_row("2", hour, "1") for hour in range(23)]
    table = stations.excess_table(home / "excesses")
    messages = [
        make_message(1, aqi="38"),
        make_message(1, aqi="38.5", time=None),
        make_message(2, aqi="99"),
    ]
    for log_rows in (history_rows, []):
        history_df = support.make_log_df(spark, log_rows)
        deliver(stations.start_baseline_excesses, history_df, table, batches=[messages])
    flagged = values(table.read(), "msg_offset", "aqi", "baseline_aqi")
    assert flagged == [(1, 38.5, 38), (4, 38.5, 38)]


def test_cell_index_includes_reading_one_year_late(home, deliver):
    table = replace(grid.cell_table(home / "cells"), fold_every=2)
    first = [
        make_message(1, 0, "10"),
        make_message(1, 0.5, "20"),
        make_message(1, 9000, "5"),
    ]
    second = [
        make_message(1, 0, "10.0", sent=9000),
        make_message(2, 0.9, "60", sent=9000, lat=21.1),
    ]
    deliver(
        grid.start_cell_index, table, batches=[first, [make_message(aqi="-")], second]
    )
    assert values(table.read()) == [
        (at(0), 21.0, 105.0, 3, 2, 30, 60),
        (at(9000), 21.0, 105.0, 1, 1, 5, 5),
    ]


def test_grid_join_emits_each_pair_once_regardless_of_arrival_order(
    spark, home, deliver
):
    lake = Lake(home / "lake")
    table = replace(grid.pair_table(home / "pairs"), fold_every=1)
    original = make_reading(0, 1.0, lat=21.0)
    duplicate = make_reading(0, 1.0, lat=21.0)
    arrivals = [
        (
            [original, duplicate, make_reading(0.5, 9.0, lat=21.0)],
            [make_message(1, 0.5), make_message(1, 100)],
        ),
        (
            [duplicate, make_reading(0, None, lat=21.0, load_id=2)],
            [make_message(1, 0.9, sent=500)],
        ),
        ([make_reading(100, 3.0, lat=21.0, load_id=3)], [make_message(None, 0)]),
    ]
    for readings, messages in arrivals:
        lake.append(lake_rows(spark, readings))
        deliver(grid.start_grid_pairing, lake.stream(), table, batches=[messages])
    assert values(table.read(), "msg_offset", "load_id", "pm2_5") == [
        (0, 1, 1.0),
        (0, 2, None),
        (1, 3, 3.0),
        (2, 1, 1.0),
        (2, 2, None),
    ]


def test_daily_means_apply_out_of_order_revisions(spark, home):
    lake = Lake(home / "lake")
    warehouse = Warehouse(home / "warehouse")

    def process_available():
        grid.start_daily_means(
            lake, warehouse, home / "checkpoint", TRIGGER_ONCE
        ).awaitTermination()

    first = [
        make_reading(0, None, load_id=3),
        make_reading(1, 2.0),
        make_reading(24, 5.0),
    ]
    second = [make_reading(0, 9.0, load_id=2), *[make_reading(1, 4.0, load_id=2)] * 2]
    for readings in (first, second):
        lake.append(lake_rows(spark, readings))
        process_available()
    delete_last_commit(home / "checkpoint")
    process_available()
    means = values(warehouse.daily_avg.read(), "date_id", "readings", "daily_avg_pm2_5")
    assert means == [(20250607, 2, 4.0), (20250608, 1, 5.0)]

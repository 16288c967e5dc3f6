"""Polls, messages and the station log, in batch."""

import json
import random
from collections import Counter
from datetime import timedelta, timezone
from itertools import groupby, pairwise
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit, when

from airshed.jobs.stations import backfill_station_log, publish_polls
from airshed.operators import live, sequences, sketches, stations
from airshed.operators.messages import decode_messages, message_texts
from airshed.operators.polls import merge_feeds
from airshed.plans.sql import prepend_shared_ctes
from airshed.plans.stations import approx_active_stations, station_publish_job
from airshed.schemas import STATION_COLUMNS
from airshed.sources import topic
from airshed.streaming.ingest import station_table
from tests.support import (
    assert_matches_sql,
    at,
    make_poll_item,
    make_log_df,
    make_log_row,
    make_message,
    make_messages_df,
    make_poll,
    polls,
    raw_message,
    records,
    values,
)


def test_publishing_skips_silent_stations_and_reports_failed_polls(spark, home):
    listed = [
        make_poll_item(7),
        make_poll_item(7),
        {"aqi": " - "},
        make_poll_item(8, "-"),
        make_poll_item(9, None),
    ]
    # The failed answers are made up for the test.
    landed = [
        make_poll(1, listed),
        make_poll(2, listed, status_code=None),
        make_poll(3, listed, status_code=503),
        make_poll(4, body='{"status":"error","data":"over quota"}'),
        make_poll(5, body=make_poll(items=listed)["body"][:-3]),
        make_poll(6, body=None),
        make_poll(7, body=make_poll(items=listed)["body"] + ',"x":2'),
        make_poll(8),
        make_poll(9, body='{"status":"ok"}'),
        make_poll(10, listed[3:]),
    ]
    folder = topic.FolderTopic(home / "topic")
    failures = publish_polls(polls(spark, landed), folder)

    broken = {"timeout": 1, "http_error": 1, "provider_error": 1, "unreadable_body": 3}
    assert failures == broken | {"empty": 2, "all_silent": 1}
    sent = values(folder.read(), "msg_key", "msg_value")
    assert [key for key, _ in sent] == [b"7", b"7", b"None"]
    empty = dict.fromkeys(("uid", "lat", "lon", "time", "station"))
    assert json.loads(sent[2][1]) == empty | {"aqi": " - "}
    decoded = values(decode_messages(folder.read()), *STATION_COLUMNS)
    assert decoded[1] == ("7", 21.0, 105.0, "57", at(0), "Mill")


def test_sample_messages_hold_their_poll_items(spark, sample_dir):
    published = station_publish_job(spark, sample_dir)
    text = """
        SELECT coalesce(uid::VARCHAR, 'None') AS key_text, uid, lat, lon, aqi, time_text, station
        FROM poll_items
    """
    assert_matches_sql(
        published.drop("value_text").toArrow(), sample_dir, prepend_shared_ctes(text)
    )
    for row in records(
        published.drop("key_text").withColumnRenamed("time_text", "time")
    ):
        assert json.loads(row.pop("value_text")) == row


def test_station_on_a_shared_edge_comes_from_both_feeds(spark):
    listed = [
        make_poll_item(1, lat=16.0),
        make_poll_item(2, lat=15.9),
        make_poll_item(3, lon=None),
    ]
    landed = [
        make_poll(1, listed),
        make_poll(2, listed),
        make_poll(3, listed, feed="south", lat1=8.0, lat2=16.0),
    ]
    merged = merge_feeds(polls(spark, landed))
    assert values(merged, "uid", "deliveries", "feeds") == [
        (1, 3, "north,south"),
        (2, 1, "south"),
    ]


def test_decoding_keeps_every_message(spark):
    partial = b'{"uid":12,"lat":21,"lon":"105","aqi":57,"time":"2025-06-07T14:00:00+09:00","x":1}'
    # Unreadable values, made up for the test.
    unreadable = [
        None,
        b"",
        b"oops",
        partial[:-1],
        b"[" + partial + b"]",
        b'{"uid":"\xff"}',
    ]
    decoded = decode_messages(
        make_messages_df(spark, map(raw_message, [partial, *unreadable]))
    )
    assert values(decoded, *STATION_COLUMNS) == [
        *[(None,) * 6] * len(unreadable),
        ("12", 21.0, None, "57", at(5), None),
    ]


def test_replay_shows_bytes_as_sent(spark):
    sent = [raw_message(b'{"a":"\\u00e9"}', key=b""), raw_message(b"a\xff", key=None)]
    sent.append(raw_message(b""))
    assert values(
        message_texts(make_messages_df(spark, sent)).drop("msg_partition")
    ) == [
        (0, None, '{"a":"\\u00e9"}', True),
        (1, None, "a�", False),
        (2, "1", "", False),
    ]


def test_text_after_a_value_makes_a_message_unreadable(spark):
    # Deliberately broken messages, made up for the test.
    texts = b'{"uid":1,"aqi":"5"},"x":2', b'{"uid":2},"complete":true}<html>'
    decoded = decode_messages(make_messages_df(spark, map(raw_message, texts)))
    assert values(decoded, "readable", "uid", "aqi") == [(False, None, None)] * 2


def test_replay_between_offsets(spark, home):
    folder = topic.FolderTopic(home / "topic")
    folder.publish(
        make_messages_df(
            spark, [make_message() | {"msg_partition": n % 3} for n in range(9)]
        )
    )
    assert values(folder.read(start={0: 3, 1: 2}, end={0: 6}), "msg_offset") == [
        2,
        3,
        4,
        5,
        7,
        8,
    ]


def test_topic_addresses(spark, home):
    assert topic.open_topic(spark, home.path) == topic.FolderTopic(home)
    # The broker names are made up for the test.
    on_brokers = topic.open_topic(spark, "kafka://a:1,b:2/aqi")
    assert on_brokers == topic.KafkaTopic(spark, "a:1,b:2", "aqi")
    with pytest.raises(ValueError, match="host:port/topic"):
        topic.open_topic(spark, "kafka://a:1")


def test_kafka_offsets_are_given_under_the_topic_name():
    session = Mock()
    # The broker name is made up for the test.
    topic.KafkaTopic(session, "a:1", "aqi").read(start={0: 5, 1: 0})
    options = session.read.format("kafka").options.call_args.kwargs
    assert json.loads(options["startingOffsets"]) == {"aqi": {"0": 5, "1": 0}}
    assert (options["subscribe"], options["endingOffsets"]) == ("aqi", "latest")


def test_kafka_stream_takes_its_start_and_options():
    session = Mock()
    # The broker name is made up for the test.
    topic.KafkaTopic(session, "a:1", "aqi", {"maxOffsetsPerTrigger": "9"}).stream_from(
        {0: 5}
    )
    options = session.readStream.format("kafka").options.call_args.kwargs
    assert json.loads(options["startingOffsets"]) == {"aqi": {"0": 5}}
    assert options["maxOffsetsPerTrigger"] == "9"


def test_kafka_columns_map_both_ways(spark):
    sent = make_messages_df(spark, [make_message()])
    stamps = {
        "offset": lit(0).cast("bigint"),
        "partition": lit(0),
        "timestamp": lit(at()),
    }
    assert records(
        topic.from_kafka(topic.to_kafka(sent).withColumns(stamps))
    ) == records(sent)


def test_backfill_adds_only_what_is_missing(spark, home):
    log = station_table(home / "log")
    log.append(
        make_log_df(
            spark, [make_log_row(station=None)] * 2 + [make_log_row(measured_at=None)]
        )
    )
    same_instant = make_message(time="2025-06-07T07:00:00+07:00")
    known = [
        same_instant,
        make_message(time="unknown", station="Mill"),
        raw_message(b""),
    ]
    replayed = make_messages_df(
        spark, [*known, make_message(aqi="51"), make_message(aqi="51")]
    )
    assert values(backfill_station_log(replayed, log), "aqi") == ["51"]
    assert backfill_station_log(replayed, log).isEmpty()
    assert values(log.read(), "aqi") == ["50", "50", "50", "51"]


def test_recent_window_includes_both_ends(spark):
    times = [at(6, seconds=-1), at(6), at(6), at(12), at(12, seconds=0.001), None]
    log = make_log_df(spark, [make_log_row(measured_at=time) for time in times])
    naive_now = at(12).replace(tzinfo=None)
    assert values(live.recent_readings(log, naive_now), "ts") == [at(6), at(12)]


def test_trailing_window_reads_only_its_days_of_the_table(spark, home):
    log = station_table(home / "log")
    log.append(
        make_log_df(spark, [make_log_row(hour=hour) for hour in (-30, -1, 1, 30)])
    )
    now = at(2).astimezone(timezone(timedelta(hours=-9)))
    stored = log.read(live.trailing_days(now))
    assert len(stored.inputFiles()) == 2
    assert values(live.recent_readings(stored, now), "ts") == [at(-1), at(1)]


@pytest.mark.parametrize(
    ("frame", "weights"), [(1, [None, 10.0]), (2, [60.0]), (3, [])]
)
def test_heatmap_frames(spark, frame, weights):
    seconds = {-1: "1", 10: " 10 ", 50: "NaN", 60: "60"}
    rows = [
        make_log_row(aqi=aqi, measured_at=at(6, second))
        for second, aqi in seconds.items()
    ]
    assert (
        values(
            live.heatmap_frame(make_log_df(spark, rows * 2), at(12), frame), "weight"
        )
        == weights
    )


@pytest.mark.parametrize("chunk_seconds", [1, 5 * 3600, 10**9])
def test_runs_do_not_depend_on_the_chunks(spark, chunk_seconds):
    draw, rows, expected = random.Random(7), [], []
    for uid, steadiness in (("a", 1), ("b", 4), ("c", 40)):
        hours = sorted(draw.sample(range(400), 200))
        series = [
            (hour, draw.choice(["1"] * steadiness + ["2", None])) for hour in hours
        ]
        rows += [make_log_row(uid, hour, aqi) for hour, aqi in series]
        grouped = groupby(series, key=lambda reading: reading[1])
        runs = [(aqi, [at(hour) for hour, _ in run]) for aqi, run in grouped]
        for (aqi, times), (_, following) in pairwise([*runs, (None, [None])]):
            expected.append((uid, times[0], times[-1], following[0], len(times), aqi))
    found = sequences.collapse_station_runs(
        make_log_df(spark, rows), ["aqi"], chunk_seconds=chunk_seconds
    )
    assert (
        values(found, "uid", "first_at", "last_at", "next_at", "readings", "aqi")
        == expected
    )


def test_returning_to_an_old_name_starts_a_new_version(spark):
    names = [
        (0, "Mill"),
        (30, "Mill"),
        (31, "Mill"),
        (31, "mill"),
        (40, None),
        (90, "Mill"),
    ]
    log = make_log_df(
        spark, [make_log_row(hour=hour, station=name) for hour, name in names]
    )
    assert values(stations.build_attribute_history(log).drop("uid", "lat", "lon")) == [
        (1, "Mill", at(0), at(31), 2),
        (2, "mill", at(31), at(90), 1),
        (3, "Mill", at(90), None, 1),
    ]


def test_stuck_run_needs_six_readings_and_six_hours(spark):
    rows = [make_log_row("stuck", hour, "7") for hour in (21, 22, 23, 24, 25)]
    rows += [
        make_log_row("stuck", 22, "3"),
        make_log_row("stuck", 26, "n/a"),
        make_log_row("stuck", 27, " 7.0"),
    ]
    rows += [make_log_row("brief", hour) for hour in range(6)]
    rows += [make_log_row("few", hour) for hour in range(0, 50, 10)] * 2
    assert values(stations.find_stuck_runs(make_log_df(spark, rows))) == [
        ("stuck", at(21), at(27), 6, 7)
    ]


def test_activity_of_the_sample_is_exact_while_sketches_are_not_full(spark, sample_dir):
    text = """
        WITH known AS (
            SELECT *, measured_at::DATE AS date FROM logged_rows
            WHERE uid IS NOT NULL AND measured_at IS NOT NULL
        )
        SELECT date, count(*) AS row_count, count(DISTINCT uid) AS stations,
            count(DISTINCT (uid, measured_at)) AS readings,
            (
                SELECT count(DISTINCT uid) FROM known AS week
                WHERE week.date BETWEEN known.date - 6 AND known.date
            ) AS stations_7d
        FROM known
        GROUP BY date
    """
    found = approx_active_stations(spark, sample_dir).toArrow()
    assert_matches_sql(found, sample_dir, prepend_shared_ctes(text))


def test_large_activity_estimates_are_close_and_ignore_repeats(spark):
    log = spark.range(200_000).select(
        (col("id") % 150_000).cast("string").alias("uid"),
        when(col("id") < 100_000, at())
        .otherwise(at() + timedelta(6))
        .alias("measured_at"),
    )

    def estimates(rows):
        activity = sketches.estimate_station_activity(
            sketches.build_daily_activity_sketches(rows)
        )
        return values(activity.drop("row_count"))

    once = estimates(log.coalesce(1))
    assert once[1][1:] == pytest.approx((100_000, 100_000, 150_000), rel=0.03)
    assert estimates(log.union(log).repartition(7)) == once


def test_heavy_senders_among_far_more_keys_than_counters(spark):
    draw = random.Random(8)
    keys = [b"big"] * 9000 + [b"None"] * 600 + [b"small"] * 290
    keys += [str(number).encode() for number in range(30_000 - len(keys))]
    draw.shuffle(keys)
    sent = [raw_message(None, key=key) for key in (*keys, None)]
    sent += [raw_message(None, key=b"") | {"msg_partition": 1}]
    found = values(
        sketches.find_heavy_hitters(make_messages_df(spark, sent).coalesce(2))
    )

    totals = [(partition, key, total) for partition, key, _, total in found]
    assert totals == [(0, "None", 30_000), (0, "big", 30_000), (1, "", 1)]
    for _, key, estimate, total in found[:2]:
        assert abs(Counter(keys)[key.encode()] - estimate) <= 0.001 * total

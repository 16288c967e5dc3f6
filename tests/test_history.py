"""Tests for extracting readings, classifying provider responses and planning requests."""

import json
import random
from datetime import datetime

import pytest

from airshed.functions.geo import Grid
from airshed.jobs.extract import extract_history
from airshed.operators import history
from airshed.sources.staging import Staging
from airshed.sources.state import JobState
from tests.support import (
    HOUR,
    START_EPOCH_SECONDS,
    entry,
    make_response,
    responses,
    values,
)


def test_malformed_entries_preserve_array_position(spark):
    entries = [
        entry(0, "7", 2.0, no=1.234),
        None,
        5,
        {"dt": "soon", "components": 3, "extra": []},
    ]
    body = json.dumps({"coord": {"lat": 0, "lon": 0}, "list": entries})
    readings_df = history.extract_readings(responses(spark, [make_response(body=body)]))
    assert values(
        readings_df, "position", "dt", "lat", "pm2_5", "nitric_oxide", "aqi_level"
    ) == [
        (0, START_EPOCH_SECONDS, 21.75, None, 1.234, 2),
        *[(position, None, 21.75, None, None, None) for position in (1, 2, 3)],
    ]


def test_classifies_responses_by_status_and_body(spark):
    valid_body = make_response(entries=[entry(0), entry(1)])["body"]
    # The truncated and HTML bodies are synthetic test data.
    cases = [
        ({"body": valid_body, "retry_after": 5}, ("ok", None, 2)),
        ({"body": '{"list":[]}'}, ("empty", None, 0)),
        ({"body": '{"list":null}'}, ("empty", None, 0)),
        ({"body": "{}"}, ("empty", None, 0)),
        ({"status_code": 429}, ("retry", 60, 0)),
        ({"status_code": 429, "retry_after": 0, "body": valid_body}, ("retry", 0, 0)),
        ({"status_code": 500, "body": valid_body}, ("failed", None, 0)),
        ({"status_code": None, "body": valid_body}, ("failed", None, 0)),
        *[
            ({"body": body}, ("failed", None, 0))
            for body in (valid_body[:-1], "<html>", "[]", None)
        ],
        ({"body": '{"list":"none"}'}, ("failed", None, 0)),
    ]
    responses_df = responses(
        spark, [make_response(n, **overrides) for n, (overrides, _) in enumerate(cases)]
    )
    classified_df = history.classify_responses(responses_df).drop("lat", "lon")
    assert [row[1:] for row in values(classified_df)] == [
        outcome for _, outcome in cases
    ]
    assert values(history.extract_readings(responses_df), "response_id") == [0, 0]


@pytest.mark.parametrize(
    ("now", "hour"), [("22:59", 23), ("23:00", 47), ("06:00+07:00", 23)]
)
def test_fetch_window_ends_at_most_recent_23_utc(now, hour):
    assert (
        history.sweep_end(datetime.fromisoformat(f"2025-06-08T{now}"))
        == START_EPOCH_SECONDS + hour * HOUR
    )


def test_default_grid_bounds_are_inclusive(spark):
    points = values(history.grid_points(spark))
    assert (len(set(points)), points[0], points[-1]) == (
        2205,
        (8.0, 102.0),
        (23.5, 110.5),
    )


def test_request_plan_supports_tenth_degree_grid(spark):
    rows = [
        make_response(1, lat=0.3, lon=-0.1),
        make_response(2, hours=(0, 30), status_code=500),
    ]
    grid = Grid(south=0.1, west=-0.1, north=0.3, east=-0.1, step=0.1)
    plan_df = history.plan_requests(responses(spark, rows), datetime(2025, 7, 1), grid)
    assert values(plan_df, "lat", "in_home_grid", "answered_until") == [
        (0.1, True, None),
        (0.2, True, None),
        (0.3, True, START_EPOCH_SECONDS + 24 * HOUR),
        (21.75, False, None),
    ]
    assert set(values(plan_df, "window_start")) == {START_EPOCH_SECONDS + 30 * HOUR}


def test_response_with_trailing_content_is_classified_as_failed(spark):
    # Synthetic body that is deliberately malformed.
    body = make_response(entries=[entry()])["body"] + ',"cod":200'
    classified_df = history.classify_responses(
        responses(spark, [make_response(body=body)])
    )
    assert values(classified_df, "outcome") == ["failed"]


def test_undelivered_windows_match_brute_force_reference(spark):
    rng = random.Random(3)
    rows = []
    requested = set()
    delivered = set()
    for response_id in range(120):
        lat, status = float(rng.randrange(8)), rng.choice([200, 200, 500, None])
        start_hour = rng.randrange(400) / 2
        end_hour = start_hour + rng.randrange(-4, 30) / 2
        hours = [
            start_hour + rng.randrange(-3, 30) / 2 for _ in range(rng.randrange(25))
        ]
        rows.append(
            make_response(
                response_id,
                map(entry, hours),
                (start_hour, end_hour),
                lat=lat,
                status_code=status,
            )
        )
        requested |= {
            (lat, hour) for hour in range(300) if start_hour <= hour <= end_hour
        }
        delivered |= {(lat, hour) for hour in hours if status == 200}
    missing, actual = requested - delivered, []
    for lat, _, start, end, hours in values(
        history.find_undelivered_windows(responses(spark, rows))
    ):
        gap = range(
            (start - START_EPOCH_SECONDS) // HOUR,
            (end - START_EPOCH_SECONDS) // HOUR + 1,
        )
        assert len(gap) == hours
        assert not {(lat, gap.start - 1), (lat, gap.stop)} & missing
        actual += [(lat, hour) for hour in gap]
    assert actual == sorted(missing)


def test_extract_overwrites_staging_and_reports_failed_checks_without_dropping_rows(
    spark, home
):
    staging = Staging(home / "staging")
    state = JobState(home / "state")
    extract_history(
        responses(spark, [make_response(1, [entry(0)])]), staging, state, load_id=1
    )
    second_response = make_response(2, [entry(24, 1.2345, level=9)] * 2, hours=(24, 48))
    extract_history(responses(spark, [second_response]), staging, state, load_id=2)

    assert values(staging.readings(), "pm2_5", "aqi_level") == [(1.2345, 9)] * 2
    assert state.fetch_cursor.get() == START_EPOCH_SECONDS + 48 * HOUR
    failed_checks_df = state.verdicts.read().filter("NOT success")
    assert values(failed_checks_df, "load_id", "rule", "unexpected_count") == [
        (2, "aqi_level_range", 2)
    ]


def test_fetch_cursor_does_not_advance_when_staging_fails(spark, home, stop_once):
    state = JobState(home / "state")
    with stop_once(Staging, "replace"):
        extract_history(
            responses(spark, [make_response(1, [entry()])]),
            Staging(home / "files"),
            state,
        )
    assert state.fetch_cursor.get() is None

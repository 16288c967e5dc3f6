"""End-to-end tests that invoke the CLI as a scheduler would."""

import pytest

from airshed import cli
from airshed.commands import COMMANDS
from airshed.streaming.ingest import station_table
from tests.support import (
    HOUR,
    START_EPOCH_SECONDS,
    entry,
    make_poll_item,
    make_log_df,
    make_log_row,
    make_message,
    make_messages_df,
    make_poll,
    polls,
    make_response,
    responses,
    values,
)


@pytest.fixture
def airshed(spark, tmp_path):
    """Provide a CLI runner that expands ``@`` to ``tmp_path`` and reads back any ``--output``."""

    def run(command_line, *extra_args):
        arguments = [*command_line.replace("@", f"{tmp_path}/").split(), *extra_args]
        cli.main(arguments, spark)
        if "--output" in arguments:
            return spark.read.parquet(arguments[arguments.index("--output") + 1])
        return None

    return run


@pytest.mark.parametrize(
    "command", [command.__name__.replace("_", "-") for command in COMMANDS]
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit):
        cli.main([command, "--help"])
    assert f"airshed {command}" in capsys.readouterr().out


def test_grid_pipeline_end_to_end(spark, home, airshed):
    response = make_response(1, [entry(0, 6.0), entry(1, 12.0, level=7)], hours=(0, 23))
    responses(spark, [response]).write.parquet((home / "responses").path)
    airshed("extract --responses @responses --staging @staging --state @state")
    for _ in range(2):
        airshed("load --staging @staging --lake @lake --state @state")
    airshed("build --lake @lake --warehouse @star --state @state")

    yearly_df = airshed(
        "yearly-page --warehouse @star --year 2025 --point 21.75,105 --output @year"
    )
    assert values(yearly_df, "month", "avg_aqi") == [(6, 37.5)]
    monthly_df = airshed(
        "monthly-page --warehouse @star --year 2025 --month 6 --output @month"
    )
    assert values(monthly_df, "daily_avg_aqi") == [37.5]
    daily_df = airshed("daily-page --warehouse @star --day 2025-06-07 --output @day")
    assert values(daily_df, "aqi") == [25, 50]
    query = "SELECT hour FROM fact_air_quality WHERE aqi > :least"
    result_df = airshed(
        "sql --warehouse @star --parameters least=30 --output @answer --text", query
    )
    assert values(result_df) == [1]

    check_results_df = airshed(
        "check --staging @staging --lake @lake --results @checks --output @verdicts"
    )
    assert values(check_results_df.filter("NOT success"), "rule") == [
        "aqi_level_range",
        "aqi_level_set",
    ]
    compaction_stats_df = airshed(
        "compact --lake @lake --days 2025-06-07 --output @account"
    )
    assert values(compaction_stats_df, "rows_before", "rows_after") == [(2, 2)]
    refresh_command = "refresh --lake @lake --warehouse @star --state @state --built-at 2000-01-01T00:00"
    assert values(airshed(f"{refresh_command} --output @changes"), "aqi_after") == [
        37.5
    ]
    request_plan_df = airshed(
        "plan-sweep --responses @none --state @state --grid 0,0,1,1 --output @sweep"
    )
    assert (
        values(request_plan_df, "window_start")
        == [START_EPOCH_SECONDS + 23 * HOUR] * 25
    )

    csv_args = "--target @csv/{table} --target-format csv --options header=true"
    airshed(f"export --warehouse @star {csv_args}")
    assert (
        spark.read.csv((home / "csv/fact_air_quality").path, header=True).count() == 2
    )

    sync_stats_df = airshed(
        "sync --lake @lake --state @state --target @o/{table} --format orc --output @n"
    )
    assert values(sync_stats_df, "rows_sent") == [1, 1, 1, 2]
    page_command = (
        "daily-page --warehouse @o/{table} --format orc --day 2025-06-07 --statistics"
    )
    assert values(
        airshed(f"{page_command} --output @figures"), "min_aqi", "max_aqi"
    ) == [(25, 50)]


def test_forecast_from_a_nightly_run(spark, home, airshed):
    response = make_response(1, [entry(hour, 6.0) for hour in range(24)])
    responses(spark, [response]).write.parquet((home / "responses").path)
    airshed("nightly --responses @responses --home @home")
    with pytest.raises(FileNotFoundError):
        airshed("forecast --model @model --day 2025-06-14")
    airshed(
        "train --warehouse @home/warehouse --model @model --point 21.75,105 --month 6"
    )
    forecast_df = airshed("forecast --model @model --day 2025-06-14 --output @forecast")
    assert values(forecast_df, "predicted_aqi") == [25] * 24


def test_station_pipeline_end_to_end(spark, home, airshed):
    polls(
        spark,
        [make_poll(1, [make_poll_item(1), make_poll_item(1), make_poll_item(2, "-")])],
    ).write.parquet((home / "polls").path)
    airshed(
        "produce --feeds @polls --topic @topic --checkpoint @producer --interval once"
    )
    airshed(
        "consume --topic @topic --table @log --checkpoint @consumer --interval once"
    )
    recent_df = airshed(
        "live-page --table @log --now 2025-06-07T06:00 --output @recent"
    )
    assert values(recent_df, "station_id", "aqi") == [("1", "57")]
    heatmap_df = airshed(
        "live-page --table @log --now 2025-06-07T06:00 --frame 1 --output @heat"
    )
    assert values(heatmap_df, "lat", "weight") == [(21.0, 57)]
    health_df = airshed("feed-health --health-table @producer/health --output @health")
    assert values(health_df, "messages", "status") == [(2, "delivering")]

    airshed("publish --polls @polls --topic @archive")
    assert airshed("backfill --topic @archive --table @log --output @added").isEmpty()


def test_auxiliary_streams_write_their_output_tables(spark, home, airshed):
    response = make_response(1, [entry(0, 6.0)], lat=21.0)
    responses(spark, [response]).write.parquet((home / "responses").path)
    make_messages_df(
        spark, [make_message(1), make_message(1), make_message(2, aqi="-")]
    ).write.parquet((home / "t").path)
    station_table(home / "log").append(
        make_log_df(spark, [make_log_row("1", h, "9") for h in range(24)])
    )
    airshed("merge --responses @responses --lake @lake --state @state")
    commands = [
        "consume --topic @t --table @latest --view latest",
        "split --topic @t --table @distinct --set-aside @aside --keep distinct",
        "flag-excesses --topic @t --log @log --table @excesses",
        "pair-with-grid --topic @t --lake @lake --table @pairs",
        "follow-lake --lake @lake --warehouse @star",
        "consume --topic @t --table @sessions --view sessions",
    ]
    for index, command in enumerate(commands):
        airshed(f"{command} --checkpoint @checkpoint{index} --interval once")

    assert values(
        airshed("read-view --table @latest --view latest --output @now"), "uid"
    ) == ["1"]
    expected_counts = {
        "@distinct": 2,
        "@excesses --view excesses": 2,
        "@pairs --view pairs": 3,
        "@sessions --view sessions --checkpoint @checkpoint5": 2,
    }
    for index, (view_args, expected_count) in enumerate(expected_counts.items()):
        assert (
            airshed(f"read-view --table {view_args} --output @view{index}").count()
            == expected_count
        )
    assert spark.read.parquet((home / "star/daily_avg").path).count() == 1


@pytest.mark.parametrize(
    ("start", "uids"), [("latest", "3"), ("earliest", "123"), ('{"0":1}', "23")]
)
def test_forward_preserves_starting_offsets_across_restarts(
    spark, home, airshed, start, uids
):
    forward_command = "forward --topic @t --table @log --format json --checkpoint @state --interval once"
    make_messages_df(spark, [make_message(1), make_message(2)]).write.parquet(
        (home / "t").path
    )
    airshed(f"{forward_command} --start {start}")
    make_messages_df(spark, [make_message(3)], first_offset=2).write.parquet(
        (home / "t").path, "append"
    )
    airshed(forward_command)
    page_df = airshed(
        "live-page --table @log --format json --now 2025-06-07T06:00 --output @page"
    )
    assert values(page_df, "station_id") == list(uids)


def test_named_query_accepts_parameters(airshed, sample_dir, capsys):
    airshed(
        f"query yearly_report --data-dir {sample_dir} --year 2024 --point 21,105.75 --show 1"
    )
    assert "|21.0|105.75|4 " in capsys.readouterr().out

"""Tests for column expressions against hand-calculated values."""

import math
import struct
from datetime import date
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, lit, unix_date

from airshed.functions import aqi, clock, geo, keys, numbers, payloads
from airshed.schemas import FACT_POLLUTANTS
from tests.support import (
    START_EPOCH_SECONDS,
    at,
    evaluate_expression,
    great_circle_km,
    murmur3,
)

OUT_OF_BAND_CONCENTRATIONS = [
    12.05,
    35.45,
    55.45,
    150.45,
    250.45,
    350.45,
    -1.0,
    500.41,
    math.nan,
]


def test_pm25_aqi_at_band_boundaries_and_midpoints(spark):
    cases = {
        0: 0,
        6: 25,
        12: 50,
        12.1: 51,
        23.75: 75.5,
        35.4: 100,
        35.5: 101,
        45.45: 125.5,
    }
    cases |= {
        55.4: 150,
        55.5: 151,
        150.4: 200,
        150.5: 201,
        250.4: 300,
        250.5: 301,
        350.4: 400,
    }
    cases |= {350.5: 401, 500.4: 500}
    assert evaluate_expression(
        spark, aqi.pm25_aqi("x"), "DOUBLE", cases
    ) == pytest.approx([*cases.values()])


@pytest.mark.parametrize("unmatched", [8.5, None])
def test_pm25_aqi_returns_fallback_outside_bands(spark, unmatched):
    actual = evaluate_expression(
        spark,
        aqi.pm25_aqi("x", unmatched),
        "DOUBLE",
        [*OUT_OF_BAND_CONCENTRATIONS, None],
    )
    assert actual == [unmatched] * len(OUT_OF_BAND_CONCENTRATIONS) + [None]


def test_decimal_aqi_is_exact_for_every_concentration(spark):
    def compute_exact_aqi(concentration):
        for band in aqi.PM25_BANDS:
            low, high, index_low, index_high = (Fraction(str(bound)) for bound in band)
            if low <= concentration <= high:
                index = (index_high - index_low) / (high - low) * (
                    concentration - low
                ) + index_low
                return Decimal(math.floor(index * 100 + Fraction(1, 2))) / 100
        return None

    inputs = [Decimal(hundredths) / 100 for hundredths in range(-5, 50050)]
    actual = evaluate_expression(
        spark, aqi.pm25_aqi_decimal("x"), "DECIMAL(5,2)", inputs
    )
    assert actual == [compute_exact_aqi(Fraction(value)) for value in inputs]


@pytest.mark.parametrize("pollutant", FACT_POLLUTANTS)
def test_sub_index_is_monotonic_from_0_to_500(spark, pollutant):
    df = spark.range(4000).selectExpr(f"pow(1.003, id) - 1 AS {pollutant}")
    actual = [row[0] for row in df.select(aqi.sub_index(pollutant)).collect()]
    assert actual == sorted(actual)
    assert (actual[0], actual[-1]) == (0, 500)


def test_storage_rounding_matches_numpy(spark):
    inputs = [
        0.125,
        1.015,
        0.575,
        -2.675,
        *np.random.default_rng(1).uniform(0, 99, 500).round(3),
    ]
    actual = evaluate_expression(
        spark, numbers.round_for_storage("x"), "DOUBLE", inputs
    )
    assert actual[:3] == [0.12, 1.01, 0.57]
    assert actual == list(np.round(inputs, 2))


def test_report_rounding_is_half_away_from_zero_despite_float_error(spark):
    inputs = [
        math.nextafter(4.955, 0),
        math.nextafter(4.955, 9),
        math.nextafter(-4.955, 0),
        4.9549,
    ]
    actual = evaluate_expression(spark, numbers.round_for_report("x"), "DOUBLE", inputs)
    assert actual == [4.96, 4.96, -4.96, 4.95]


def test_fixed_point_rounds_half_up_and_returns_null_on_overflow(spark):
    actual = evaluate_expression(
        spark, numbers.to_fixed_point("x"), "DOUBLE", [0.125, -0.125, 999.995, -1000.0]
    )
    assert actual == [Decimal("0.13"), Decimal("-0.13"), None, None]


def test_parse_decimal_accepts_only_plain_decimal_strings(spark):
    valid_cases = {"57": 57.0, " 57 ": 57.0, "57.5": 57.5, "-3": -3.0, "007": 7.0}
    invalid_inputs = [
        "",
        "-",
        "NaN",
        "Infinity",
        ">500",
        "n/a",
        "1e3",
        "5 7",
        "57\n",
        "57d",
        "0x10",
        None,
    ]
    actual = evaluate_expression(
        spark, numbers.parse_decimal("x"), "STRING", [*valid_cases, *invalid_inputs]
    )
    assert actual == [*valid_cases.values()] + [None] * len(invalid_inputs)


def test_snap_to_grid_rounds_half_away_from_zero(spark):
    cases = {
        16.12: 16.0,
        16.125: 16.25,
        105.88: 106.0,
        -16.125: -16.25,
        -16.12: -16.0,
        -0.1: 0.0,
    }
    actual = evaluate_expression(spark, geo.snap_to_grid("x"), "DOUBLE", cases)
    assert list(map(repr, actual)) == list(map(repr, cases.values()))


def test_distance_matches_haversine_reference(spark):
    actual = evaluate_expression(
        spark, geo.distance_km(lit(21.0), lit(105.0), "x", "x"), "DOUBLE", [-8.5]
    )
    assert actual == pytest.approx([great_circle_km((21, 105), (-8.5, -8.5))])


def test_parse_timestamp_applies_offsets_and_defaults_to_utc(spark):
    equivalent_times = [
        "T14:00:00+09:00",
        "T05:00:00Z",
        " 05:00:00",
        "T05:00",
        "T12:00+07",
        "T01:30:00-0330",
    ]
    inputs = [f"2025-06-07{time}" for time in (*equivalent_times, "T05:00:00.25")]
    actual = evaluate_expression(spark, clock.parse_timestamp("x"), "STRING", inputs)
    assert actual == [at(5)] * len(equivalent_times) + [at(5, seconds=0.25)]


def test_parse_timestamp_returns_null_for_invalid_input(spark):
    inputs = [
        "",
        "unknown",
        "2025",
        "2025-06-07",
        "now",
        "05:00:00",
        "2025-13-41T25:00:00+07:00",
    ]
    inputs += ["2025-02-30T00:00:00Z", "2025-06-07T05:00:00+99:00", None]
    assert set(
        evaluate_expression(spark, clock.parse_timestamp("x"), "STRING", inputs)
    ) == {None}


def test_utc_date_and_hour_handle_midnight_and_pre_epoch_times(spark):
    date_and_hour = F.struct(
        clock.utc_date("x").alias("date"), clock.utc_hour("x").alias("hour")
    )
    actual = evaluate_expression(
        spark,
        date_and_hour,
        "BIGINT",
        [START_EPOCH_SECONDS - 1, START_EPOCH_SECONDS, -1],
    )
    assert [tuple(row.values()) for row in actual] == [
        (date(2025, 6, 6), 23),
        (date(2025, 6, 7), 0),
        (date(1969, 12, 31), 23),
    ]


@pytest.mark.parametrize(("monday_first", "saturday"), [(False, 7), (True, 6)])
def test_weekday_numbering(spark, monday_first, saturday):
    weekday = clock.day_of_week("x", monday_first)
    assert evaluate_expression(spark, weekday, "DATE", [date(2025, 6, 14)]) == [
        saturday
    ]


def test_date_id_round_trips(spark):
    days = [date(2024, 2, 29), date(2025, 12, 31), date(1969, 1, 1)]
    assert evaluate_expression(spark, keys.date_id("x"), "DATE", days) == [
        20240229,
        20251231,
        19690101,
    ]
    assert (
        evaluate_expression(spark, keys.date_from_id(keys.date_id("x")), "DATE", days)
        == days
    )


def test_location_id_is_stable_across_column_types(spark):
    assert murmur3(struct.pack("<d", 21.75), struct.pack("<d", 105.0)) == 688953053
    assert evaluate_expression(
        spark, keys.location_id(lit(21.75), "x"), "INT", [105]
    ) == [688953053]


def test_object_parsing_requires_a_single_complete_json_object(spark):
    # Synthetic payloads that are deliberately invalid.
    invalid_inputs = [
        '{"a":1',
        '{"a":1} x',
        '{"a":1}{"a":2}',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
    ]
    invalid_inputs += [
        '{"b":"\\u00","a":1}',
        '{"a":1,"b":tru}',
        '[{"a":1}]',
        "1",
        "null",
        "",
        "ping",
        None,
    ]
    invalid_inputs += [
        '{"a":1},"x":2',
        '{"a":2},"complete":true}<html>',
        "{},{}",
        '{}],"x":[{}',
        "{}]}",
    ]
    inputs = ["{}", ' {"a":1}\n', *invalid_inputs]
    valid_flags = evaluate_expression(
        spark, payloads.is_json_object(col("x")), "STRING", inputs
    )
    parsed = evaluate_expression(
        spark, payloads.parse_object(col("x"), "a INT, b STRING"), "STRING", inputs
    )
    assert valid_flags == [True, True] + [False] * len(invalid_inputs)
    assert parsed == [{"a": None, "b": None}, {"a": 1, "b": None}] + [None] * len(
        invalid_inputs
    )


def test_array_parsing_requires_a_single_complete_json_array(spark):
    # Synthetic payloads that are deliberately invalid.
    invalid_inputs = [
        "[1",
        '[1],"x":2',
        "[1],[2]",
        '[1]],"x":[[2]',
        "[1]]}",
        "[1],",
        "{}",
        "null",
        "",
    ]
    actual = evaluate_expression(
        spark,
        payloads.parse_array(col("x")),
        "STRING",
        ["[]", " [1] ", *invalid_inputs],
    )
    assert actual == [[], ["1"]] + [None] * len(invalid_inputs)


def test_date_conversions_match_spark_beyond_four_digit_years(spark):
    epoch_days = [0, 20246, -719163, -719529, 2932896, 2932897, 106751991, -106751992]
    date_strings = evaluate_expression(
        spark, date_from_unix_date("x").cast("string"), "INT", epoch_days
    )
    assert (
        list(map(clock.day_text, epoch_days)),
        list(map(clock.parse_day, date_strings)),
    ) == (date_strings, epoch_days)
    date_ids = map(keys.date_id_of, epoch_days)
    assert (
        evaluate_expression(
            spark, unix_date(keys.date_from_id("x")), "BIGINT", date_ids
        )
        == epoch_days
    )


def test_type_mismatch_nulls_only_the_affected_field(spark):
    inputs = [
        f'{{"a":{value},"b":2}}'
        for value in ('"1.5"', '"NaN"', '""', "[1]", "{}", "true")
    ]
    parsed = payloads.parse_object(col("x"), "a DOUBLE, b DOUBLE")
    assert evaluate_expression(spark, parsed, "STRING", inputs) == [
        {"a": None, "b": 2.0}
    ] * len(inputs)

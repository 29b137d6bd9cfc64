"""Boundary and edge-case tests for column expressions."""

import math
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.functions import times
from skyledger.functions.air import aqi_category
from skyledger.functions.geo import haversine_km
from skyledger.functions.payloads import decimal_number, json_items, parse_json_strict
from skyledger.functions.text import shortest_decimal, tidy_text
from tests.builders import make_df
from tests.comparing import collect_sorted_rows, tidy


def evaluate(
    spark, column_fn, sql_type: str, values, column_name: str = "value"
) -> list:
    indexed_df = make_df(
        spark, f"number int, {column_name} {sql_type}", list(enumerate(values))
    )
    return [
        result
        for _, result in collect_sorted_rows(
            indexed_df, "number", column_fn(column_name).alias("result")
        )
    ]


def assert_maps(
    spark, column_fn, sql_type: str, cases: dict, column_name: str = "value"
) -> None:
    assert (
        dict(zip(cases, evaluate(spark, column_fn, sql_type, cases, column_name)))
        == cases
    )


def test_aqi_category_upper_bounds_are_inclusive(spark):
    cases = {
        0: "Good",
        50: "Good",
        50.5: "Moderate",
        100: "Moderate",
        150: "Unhealthy for Sensitive Groups",
        200: "Unhealthy",
        300: "Very Unhealthy",
        300.1: "Hazardous",
        math.inf: "Hazardous",
        math.nan: None,
        None: None,
    }
    assert_maps(spark, aqi_category, "double", cases)


def test_tidy_text_strips_accents_and_preserves_letters_and_vowel_signs(spark):
    cases = {
        "  São \u00a0\tPaulo ": "Sao Paulo",
        "ﬁ": "fi",
        "Łódź": "Łodz",
        "मुंबई": "मुंबई",
        "  ": "",
        None: None,
    }
    assert_maps(spark, tidy_text, "string", cases)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(), min_size=20, max_size=40))
def test_tidy_text_matches_python_reference(spark, texts):
    assert evaluate(spark, tidy_text, "string", texts) == [tidy(text) for text in texts]


def test_formats_coordinates_as_shortest_decimal_without_exponent(spark):
    cases = {
        12.5: "12.5",
        7: "7.0",
        -0.0004: "-0.0004",
        0.1 + 0.2: "0.30000000000000004",
        None: None,
    }
    assert_maps(spark, shortest_decimal, "double", cases)


def test_decimal_number_parses_only_decimal_strings(spark):
    invalid_cases = dict.fromkeys(
        ["", "n/a", "NaN", "Infinity", "1d", "0x1p3", "1\n", "true", None]
    )
    assert_maps(
        spark,
        decimal_number,
        "string",
        {"-1.5": -1.5, "7": 7, "1.0E-5": 1e-5, **invalid_cases},
    )


def test_type_mismatch_nulls_field_and_malformed_json_nulls_record(spark):
    # Synthetic payloads, most of them corrupted on purpose.
    malformed_cases = dict.fromkeys(
        [
            '{"a":1} x',
            '{"a":1}{}',
            '{"a":1},{}',
            '{"a":1',
            "{'a':1}",
            '{"a":NaN}',
            "[]",
            "",
            None,
        ]
    )
    cases = {
        '{"a":1,"b":"x"}': {"a": 1, "b": "x"},
        '{"a":"NaN","b":"x"}': {"a": None, "b": "x"},
        **malformed_cases,
    }
    assert_maps(
        spark,
        lambda json_col: parse_json_strict(json_col, "struct<a double, b string>"),
        "string",
        cases,
    )


def test_json_items_wraps_single_object_in_array(spark):
    cases = {
        ' {"a":1}': ['{"a":1}'],
        "[5,null,{}]": ["5", None, "{}"],
        "[]": [],
        "5": None,
        "{},{}": None,
        "[{}": None,
    }
    assert_maps(spark, json_items, "string", cases)


def test_parse_wall_time_requires_exact_format(spark):
    invalid_values = [
        "2026-02-30T00:00",
        "2026-01-01T24:00",
        "2026-1-1T00:00",
        "2026-01-01T00:00:00",
        "2026-01-01",
        "now",
        "",
    ]
    cases = {
        "2026-03-08T02:30": datetime(2026, 3, 8, 2, 30),
        **dict.fromkeys(invalid_values),
    }
    assert_maps(spark, times.parse_wall_time, "string", cases)


def test_parse_instant_applies_utc_offset(spark):
    expected = datetime(2026, 9, 16, 0, 21, 52, 521000, UTC)
    equivalent_cases = dict.fromkeys(
        ["2026-09-16T00:21:52.521Z", "2026-09-16T05:51:52.521000+05:30"], expected
    )
    assert_maps(
        spark,
        times.parse_instant,
        "string",
        {**equivalent_cases, "2026-09-16T00:21:52": None},
    )


def test_timestamp_formatting_and_utc_date_ignore_session_timezone(spark):
    timestamps = [datetime(2026, 3, 8, 2, 30, 4, micros, UTC) for micros in (0, 1200)]
    ist_strings = evaluate(
        spark,
        lambda timestamp_col: times.format_iso_timestamp(timestamp_col, 330),
        "timestamp",
        timestamps,
    )
    assert ist_strings == [
        "2026-03-08T08:00:04+05:30",
        "2026-03-08T08:00:04.001200+05:30",
    ]
    assert (
        evaluate(spark, times.run_stamp, "timestamp", timestamps)
        == ["20260308T023004Z"] * 2
    )
    assert (
        evaluate(spark, times.utc_date, "timestamp", timestamps)
        == [date(2026, 3, 8)] * 2
    )


def test_local_time_is_null_for_unknown_timezone(spark):
    def localize_noon_utc(timezone_col):
        return times.to_local_time(
            F.lit(datetime(2026, 9, 1, 12, tzinfo=UTC)),
            times.valid_timezone_or_null(timezone_col),
        )

    assert_maps(
        spark,
        localize_noon_utc,
        "string",
        {"Asia/Kathmandu": datetime(2026, 9, 1, 17, 45), "No/Where": None},
    )


def test_haversine_handles_identical_points_and_antimeridian_crossing(spark):
    def compute_distance_km(longitude_col):
        origin = F.named_struct(
            F.lit("latitude"), F.lit(0.0), F.lit("longitude"), F.lit(179.5)
        )
        return haversine_km(origin, origin.withField("longitude", F.col(longitude_col)))

    assert_maps(
        spark,
        compute_distance_km,
        "double",
        {179.5: 0, -179.5: pytest.approx(6371 * math.pi / 180)},
    )

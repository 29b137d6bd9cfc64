"""Test physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from skyledger.operators.dedup import first_per_key
from skyledger.operators.joins import MAX_BROADCAST_BYTES, lookup_join
from skyledger.operators.merge import (
    MAX_BROADCAST_KEYS,
    reserved_id_count,
    merge_with_surrogate_keys,
    find_new_rows,
)
from skyledger.plans.air.audits import aqi_duplicate_events
from skyledger.plans.air.reports import aqi_city_summary
from skyledger.plans.combined.exposure import aqi_with_weather
from skyledger.plans.weather.reports import (
    weather_monthly_trends,
    weather_temperature_patterns,
)
from skyledger.plans.weather.tables import FACT
from tests.builders import make_df
from tests.comparing import collect_sorted_rows

HOURLY_SINCE_JULY = {"cutoff": "2026-06-30", "live_hours": 1}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_plan_operators(plan: str) -> list[str]:
    """Return the plan's operator names, ordered from the scans to the result."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_reports_use_column_pruning_and_predicate_pushdown(spark, awkward_dir, plan_of):
    summary_plan = plan_of(aqi_city_summary(spark, awkward_dir))
    assert (
        "GreaterThanOrEqual(pm10,0.0)" in summary_plan and "ozone" not in summary_plan
    )
    patterns_plan = plan_of(weather_temperature_patterns(spark, awkward_dir))
    assert (
        "struct<local_time:timestamp_ntz,temperature_2m:double,apparent_temperature:double>"
        in patterns_plan
    )


def test_first_per_key_deduplicates_before_shuffle(spark, plan_of):
    operators = get_plan_operators(
        plan_of(
            first_per_key(
                spark.range(100).withColumn("key", F.col("id") % 2), ["key"], "id"
            )
        )
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_monthly_trends_shuffle_once_and_avoid_python_udfs(spark, awkward_dir, plan_of):
    operators = get_plan_operators(plan_of(weather_monthly_trends(spark, awkward_dir)))
    assert operators[operators.index("Generate") :].count("Exchange") == 1
    assert "ArrowEvalPython" not in operators


def test_as_of_join_uses_equi_join(spark, awkward_dir, plan_of):
    operators = get_plan_operators(plan_of(aqi_with_weather(spark, awkward_dir)))
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(operators)


@pytest.mark.parametrize(
    ("count", "broadcast"), [(None, False), (10, True), (MAX_BROADCAST_KEYS + 1, False)]
)
def test_keys_are_broadcast_only_when_count_is_known_and_within_threshold(
    spark, plan_of, count, broadcast
):
    new_rows_df = find_new_rows(spark.range(10**9), spark.range(10**10), ["id"], count)
    assert (
        "BroadcastExchange" in get_plan_operators(plan_of(new_rows_df))
    ) == broadcast


@pytest.mark.parametrize(
    ("text_length", "broadcast"), [(10, True), (MAX_BROADCAST_BYTES // 100, False)]
)
def test_lookup_is_broadcast_only_when_measured_size_is_within_threshold(
    spark, plan_of, text_length, broadcast
):
    lookup_df = (
        spark.range(10**7)
        .filter("id < 100")
        .withColumn("text", F.repeat(F.col("id").cast("string"), text_length))
    )
    plan = plan_of(lookup_join(spark.range(10**9), lookup_df, ["id"], spread_by="id"))
    assert ("BroadcastExchange" in plan, "_salt" in plan) == (broadcast, not broadcast)


def test_gold_load_merges_and_assigns_surrogate_keys_in_one_shuffle(spark, plan_of):
    rows = [(7, 1, None, "old"), (None, 1, 2, "new"), (None, 2, 1, "new")]
    df = make_df(spark, "id bigint, key int, turn int, label string", rows)
    merged_df = merge_with_surrogate_keys(
        df, ["key"], "turn", ["label"], "id", range(8, 8 + reserved_id_count(2))
    )
    assert get_plan_operators(plan_of(merged_df)).count("Exchange") == 1
    assert collect_sorted_rows(merged_df, F.col("id") > 7, "key", "turn", "label") == [
        (False, 1, 2, "old"),
        (True, 2, 1, "new"),
    ]


def test_duplicates_are_found_without_sorting(spark, awkward_dir, plan_of):
    assert not {"Sort", "SortAggregate"} & set(
        get_plan_operators(plan_of(aqi_duplicate_events(spark, awkward_dir)))
    )

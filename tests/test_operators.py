"""Test generic operators against brute-force implementations, covering skewed keys and chunk boundaries."""

import bisect
import math
import random
import statistics
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.operators import merge
from skyledger.operators.clustering import fit_kmeans
from skyledger.operators.components import connected_components
from skyledger.operators.joins import as_of_join, salted_join
from skyledger.operators.models import fit_ols_per_key
from skyledger.operators.ranks import (
    count_greater_values,
    medians,
    nearest_rank,
    value_counts,
    values_at_ranks,
)
from skyledger.operators.series import (
    aggregate_consecutive_runs,
    with_lookback_columns,
    lag_by_steps,
    trailing_mean,
)
from skyledger.operators.spatial import nearest_neighbours, with_proximity_group
from tests.builders import wall_clock_time, make_df
from tests.comparing import assert_same_rows, collect_sorted_rows

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def find_connected_components(pairs) -> set[frozenset]:
    groups = defaultdict(set)
    for member, label in pairs:
        groups[str(label)].add(member)
    return set(map(frozenset, groups.values()))


@few_examples
@given(st.sets(st.integers(-40, 40), min_size=25, max_size=75))
def test_consecutive_runs_merge_across_chunks(spark, steps):
    expected = []
    for step in sorted(steps):
        if step - 1 in steps:
            run_start, _, previous_end, amount = expected.pop()
            expected.append((run_start, step, previous_end, amount + step))
        else:
            expected.append((step, step, expected[-1][1] if expected else None, step))
    df = make_df(
        spark,
        "key int, step bigint, amount bigint",
        [(key, step, step) for key in (1, 2) for step in steps],
    )
    runs_df = aggregate_consecutive_runs(
        df, ["key"], "step", {"amount": F.sum}, chunk_steps=9
    )
    assert collect_sorted_rows(runs_df) == [
        (key, *run) for key in (1, 2) for run in expected
    ]


def test_lookback_columns_span_chunk_boundaries(spark):
    rng = random.Random(1)
    values = {step: rng.random() for step in rng.sample(range(-200, 200), 250)}

    def build_columns(window):
        return {
            "earlier": lag_by_steps("value", 4, window),
            "mean": trailing_mean("value", 3, 2, window),
        }

    def compute_trailing_mean(step):
        window_values = [
            values[step - lag] for lag in (2, 3, 4) if step - lag in values
        ]
        return statistics.mean(window_values) if window_values else None

    df = make_df(
        spark,
        "key int, step bigint, value double",
        [(1, *item) for item in values.items()],
    )
    expected = [
        (step, values.get(step - 4), compute_trailing_mean(step)) for step in values
    ]
    assert_same_rows(
        collect_sorted_rows(
            with_lookback_columns(df, ["key"], "step", 4, build_columns),
            "step",
            "earlier",
            "mean",
        ),
        expected,
    )


def test_as_of_join_matches_latest_row_within_tolerance(spark):
    rng = random.Random(2)
    right_rows = [
        (key, wall_clock_time(minutes=15 * quarter))
        for key in (1, 2)
        for quarter in rng.sample(range(600), 70)
    ]
    left_rows = [
        (row_id, rng.choice([1, 1, 2, 3, None]), wall_clock_time(minutes=5 * row_id))
        for row_id in range(1800)
    ]

    def find_latest(key, time):
        matches = (
            ts
            for right_key, ts in right_rows
            if right_key == key and time - timedelta(hours=2) <= ts <= time
        )
        return max(matches, default=None)

    left_df = make_df(spark, "id int, key int, time timestamp_ntz", left_rows)
    joined_df = as_of_join(
        left_df,
        make_df(spark, "key int, seen timestamp_ntz", right_rows),
        ["key"],
        "time",
        "seen",
        2,
    )
    assert collect_sorted_rows(joined_df) == [
        (row_id, key, time, find_latest(key, time)) for row_id, key, time in left_rows
    ]


def test_salted_join_matches_unsalted_join(spark):
    df = make_df(
        spark,
        "id int, key int",
        [(row_id, [1, 1, 2, None][row_id % 4]) for row_id in range(100)],
    )
    lookup_df = make_df(spark, "key int, figure string", [(1, "hot"), (None, "never")])
    assert collect_sorted_rows(
        salted_join(df, lookup_df, ["key"], "id", "left")
    ) == collect_sorted_rows(df.join(lookup_df, "key", "left"))


def test_quantiles_and_ranks_are_exact(spark):
    rng = random.Random(3)
    groups = {
        "one": [4.0],
        "two": [-1.0, 1e12],
        "tied": [7.0] * 300 + [rng.gauss(7, 0.01) for _ in range(100)],
        "wide": [rng.gauss(0, 1000) for _ in range(501)] + [0.0, math.inf, -math.inf],
    }
    pairs = [(key, value) for key, values in groups.items() for value in values]
    counts_df = value_counts(
        make_df(spark, "key string, x double", [*pairs, ("one", None)]), ["key"], "x"
    )
    sorted_groups = {key: sorted(values) for key, values in sorted(groups.items())}

    assert collect_sorted_rows(medians(counts_df, ["key"])) == [
        (key, len(xs), statistics.median(xs)) for key, xs in sorted_groups.items()
    ]
    p99_df = values_at_ranks(counts_df, ["key"], {"top": nearest_rank(99)})
    assert collect_sorted_rows(p99_df, "key", "top") == [
        (key, xs[(99 * len(xs) + 99) // 100 - 1]) for key, xs in sorted_groups.items()
    ]
    greater_counts = {
        (key, x, len(sorted_groups[key]) - bisect.bisect_right(sorted_groups[key], x))
        for key, x in pairs
    }
    assert (
        set(collect_sorted_rows(count_greater_values(counts_df, ["key"])))
        == greater_counts
    )


table_strategy = st.dictionaries(
    st.integers(0, 6), st.tuples(*[st.none() | st.integers(0, 9)] * 2), min_size=2
)


@few_examples
@given(table_strategy, table_strategy)
def test_upsert_overwrites_with_nulls_and_preserves_keep_columns(spark, target, source):
    target_df, source_df = (
        make_df(spark, "key int, a int, b int", [(k, *v) for k, v in t.items()])
        for t in (target, source)
    )
    latest_by_key = target | source
    earliest_by_key = source | target
    expected = [
        (key, latest_by_key[key][0], earliest_by_key[key][1])
        for key in sorted(latest_by_key)
    ]
    assert (
        collect_sorted_rows(
            merge.upsert_rows(target_df, source_df, ["key"], keep=["b"])
        )
        == expected
    )


@pytest.mark.parametrize("count", [None, 3, merge.MAX_BROADCAST_KEYS + 1])
def test_find_new_rows_returns_same_result_with_and_without_broadcast(spark, count):
    new_rows_df = merge.find_new_rows(
        spark.range(8, 11), spark.range(10), ["id"], count
    )
    assert collect_sorted_rows(new_rows_df) == [(10,)]


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    keys_df = spark.range(200_000)
    single_partition_df, multi_partition_df = (
        merge.with_surrogate_keys(keys_df.repartition(n), "serial", ["id"], after=2**40)
        for n in (1, 7)
    )
    distinct_count, min_key = single_partition_df.agg(
        F.count_distinct("serial"), F.min("serial")
    ).first()
    assert distinct_count == 200_000 and min_key > 2**40
    assert single_partition_df.exceptAll(multi_partition_df).isEmpty()


@pytest.mark.parametrize("edges_per_task", [0, 10_000])
def test_connected_components_labels_long_chain_star_and_pair(spark, edges_per_task):
    chain = range(50_000)
    star = range(-200, -2)
    pair = (-2, -1)
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        pair,
        pair[::-1],
    ]
    labels_df = connected_components(
        make_df(spark, "one int, other int", edges), edges_per_task
    )
    assert find_connected_components(collect_sorted_rows(labels_df)) == {
        frozenset(chain),
        frozenset(star),
        frozenset(pair),
    }


def generate_locations(seed: int) -> list[tuple]:
    """Generate two dense clusters about 50 km apart, plus sparse, antimeridian, polar and duplicate points."""
    rng = random.Random(seed)
    areas = [
        (10, 20, 0.01, 60),
        (10.466, 20, 0.01, 60),
        (11, 21, 2, 60),
        (0, 180, 1, 30),
        (89.5, 0, 0.5, 10),
    ]
    points = [
        (
            lat + rng.uniform(-spread, spread),
            (lon + rng.uniform(-spread, spread) + 180) % 360 - 180,
        )
        for lat, lon, spread, count in areas
        for _ in range(count)
    ]
    return [
        (point_id, *point)
        for point_id, point in enumerate(
            [*points, *[(10.0, 20.0)] * 5, (-50.0 - seed * 5, 0.0)]
        )
    ]


def distance_km(origin: tuple, target: tuple) -> float:
    def to_unit_vector(location):
        lat, lon = map(math.radians, location[1:])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(math.dist(to_unit_vector(origin), to_unit_vector(target)) / 2)
    )


@pytest.mark.parametrize("capacity", [30, 1000])
def test_nearest_neighbours_match_brute_force(spark, capacity):
    origins = generate_locations(1)
    targets = generate_locations(2)
    expected = []
    for origin in origins:
        candidates = sorted(
            (km, target[0])
            for target in targets
            if (km := distance_km(origin, target)) <= 100
        )
        nearest = [
            (origin[0], rank, station_id, km)
            for rank, (km, station_id) in enumerate(candidates[:3], 1)
        ]
        expected += nearest or [(origin[0], None, None, None)]
    sites_df = make_df(spark, "site int, latitude double, longitude double", origins)
    stations_df = make_df(
        spark, "station int, latitude double, longitude double", targets
    )
    neighbours_df = nearest_neighbours(
        sites_df, stations_df, "station", 3, 100, capacity
    )
    assert_same_rows(
        collect_sorted_rows(
            neighbours_df, "site", "nearness", "station", "distance_km"
        ),
        expected,
        tolerances=[0, 0, 0, 1e-8],
    )


@pytest.mark.parametrize("capacity", [30, 1000])
def test_proximity_groups_match_brute_force(spark, capacity):
    locations = generate_locations(3)
    groups: set[frozenset] = set()
    for location in locations:
        nearby_groups = {
            group
            for group in groups
            if any(distance_km(location, locations[member]) <= 50 for member in group)
        }
        groups = groups - nearby_groups | {
            frozenset([location[0]]).union(*nearby_groups)
        }
    df = make_df(spark, "id int, latitude double, longitude double", locations)
    assert (
        find_connected_components(
            collect_sorted_rows(
                with_proximity_group(df, "group", 50, capacity), "id", "group"
            )
        )
        == groups
    )


@pytest.mark.parametrize(("distinct", "clusters"), [(1, 1), (3, 3), (400, 4)])
def test_kmeans_converges_without_empty_clusters(spark, distinct, clusters):
    points = np.random.default_rng(4).normal(size=(distinct, 2)).repeat(2, axis=0)
    df = make_df(
        spark,
        "id int, x double, y double",
        [(point_id, *point) for point_id, point in enumerate(points)],
    )
    labelled = np.array(
        collect_sorted_rows(
            df, "x", "y", fit_kmeans(df, "id", ["x", "y"], 4).alias("cluster")
        )
    )
    points, labels = labelled[:, :2], labelled[:, 2]
    assert set(labels) == set(range(clusters))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(clusters)]
    )
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).mean() >= 0.995


def test_ols_per_key_matches_numpy_and_handles_degenerate_cases(spark):
    a, b, c, noise = np.random.default_rng(5).normal(30, 5, size=(4, 60))
    y = 3 + a - 2 * b + 0.5 * c + noise
    groups = {
        "collinear": (a, b, 0.1 * a + 0.7 * b, y),
        "fixed feature": (a, b, np.full(60, 0.1), y),
        "fixed label": (a, b, c, np.full(60, 0.3)),
        "usual": (a, b, c, y),
    }
    rows = [(key, *row) for key, columns in groups.items() for row in zip(*columns)]
    df = make_df(spark, "key string, a double, b double, c double, y double", rows)
    fits_df = fit_ols_per_key(df, ["key"], "y", {"of_a": "a", "of_b": "b", "of_c": "c"})

    coefficients, (residual,), *_ = np.linalg.lstsq(np.c_[np.ones(60), a, b, c], y)
    expected = [
        ("collinear", 60, *[None] * 5),
        ("fixed feature", 60, *[None] * 5),
        ("fixed label", 60, 0.3, 0.0, 0.0, 0.0, None),
        ("usual", 60, *coefficients, 1 - residual / (60 * y.var())),
    ]
    assert_same_rows(collect_sorted_rows(fits_df), expected)

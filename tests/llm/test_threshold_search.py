"""Tests for the top-k threshold algorithm against brute-force search."""

import tracemalloc
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from skyledger.llm.queries import nearest_vectors
from skyledger.llm.queries_sql import NEAREST_VECTORS
from skyledger.llm.threshold_search import (
    quantize,
    threshold_algorithm,
    top_inner_products,
)
from tests.comparing import assert_matches_sql
from tests.llm.corpora import collect_row_counts

SCHEMA = "vec_id long, embedding array<float>"


@given(
    arrays(
        np.int64,
        st.tuples(st.integers(5, 40), st.integers(1, 4)),
        elements=st.integers(-3, 3),
    ),
    st.booleans(),
)
def test_ranking_is_exact_with_ties_and_large_values(vectors, use_large_values):
    vectors = (
        vectors * (2**28 + 1) + np.arange(len(vectors))[:, None] % 2
        if use_large_values
        else vectors
    )
    result = threshold_algorithm(vectors[:3], vectors, 4, barred=np.arange(3))
    for query, scores in enumerate((vectors[:3] @ vectors.T).tolist()):
        expected = sorted(
            (-score, row) for row, score in enumerate(scores) if row != query
        )[:4]
        assert list(zip(-result.scores[query], result.rows[query])) == expected


def test_threshold_terminates_search_early():
    vectors = np.random.default_rng(0).normal(0, 1_000, (20_000, 3)).astype(np.int64)
    result = threshold_algorithm(vectors[:10], vectors, 5, barred=np.full(10, -1))
    assert result.depth.max() < 2_000
    assert (result.scores == -np.sort(-vectors[:10] @ vectors.T)[:, :5]).all()


def test_large_query_block_returns_exact_results_in_bounded_memory():
    vectors = np.random.default_rng(2).integers(-99, 100, (10_000, 16))
    tracemalloc.start()
    result = threshold_algorithm(vectors[:6_000], vectors, 5, barred=np.arange(6_000))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 100 * 2**20
    for query in range(0, 6_000, 37):
        ranked = np.argsort(-vectors @ vectors[query], kind="stable")
        assert result.rows[query].tolist() == ranked[ranked != query][:5].tolist()


def test_edge_case_vectors_match_brute_force_across_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    vectors = {i: (rng.integers(-4, 5, 3) / 8).tolist() for i in range(-20, 90)}
    vectors |= {
        100: [],
        101: [0.5],
        102: [0.25] * 5,
        103: [0.0] * 3,
        104: [-(2.0**-10)] * 3,
    }
    invalid_vectors = [None, [1.0, None], [float("nan")], [float("-inf")], [1e30]]
    invalid_rows = [*enumerate(invalid_vectors, 110), (None, [1.0])]
    embeddings = spark.createDataFrame(
        [*vectors.items(), *invalid_rows, (101, [0.5]), (102, [0.5])], SCHEMA
    )
    quantized_df = quantize(
        embeddings.withColumns(
            {name: F.lit("extra") for name in ("vector", "score", "shard")}
        )
    )

    quantized_vectors = {
        i: [int(np.floor(256 * x)) for x in vector] for i, vector in vectors.items()
    }
    expected = Counter()
    for query_id, query in quantized_vectors.items():
        ranked = sorted(
            (-sum(x * y for x, y in zip(query, candidate)), i)
            for i, candidate in quantized_vectors.items()
            if i != query_id
        )
        expected.update(
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(ranked[:5], 1)
        )
    assert (
        collect_row_counts(
            top_inner_products(
                quantized_df, quantized_df, 5, shard_size=4, block_size=40
            ),
            "*",
        )
        == expected
    )

    pair_df = quantized_df.filter("vec_id IN (101, 102)")
    assert collect_row_counts(top_inner_products(pair_df, pair_df, 5), "*") == {
        (101, 1, 102, 8192): 1,
        (102, 1, 101, 8192): 1,
    }


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(nearest_vectors(spark, sample_dir), NEAREST_VECTORS, sample_dir)


def test_returns_no_rows_when_either_input_is_empty(spark):
    empty_df = quantize(spark.createDataFrame([], SCHEMA))
    single_row_df = quantize(spark.createDataFrame([(0, [1.0])], SCHEMA))
    assert (
        top_inner_products(empty_df, single_row_df, 5).isEmpty()
        and top_inner_products(single_row_df, empty_df, 5).isEmpty()
    )

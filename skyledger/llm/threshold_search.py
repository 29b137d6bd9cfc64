"""Exact top-k search by inner product with the threshold algorithm (Fagin, Lotem and Naor, PODS 2001).

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. A task sorts one shard by every
dimension and searches it for one block of queries; shard results are then merged per query. Each vector is shuffled
once per block and each query once per shard, so blocks and shards are large, and tasks process queries in small batches.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.words import concat_ranges
from skyledger.session import add_package_to_worker_path

_SENTINEL_SCORE = np.iinfo(np.int64).min
_MAX_SQUARED_NORM = 9e18
_SCORES_PER_BATCH = 2**22


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each component x of ``embedding`` to the integer floor(scale * x). Returns ``vec_id`` and ``vector``.

    Rows are dropped if their id or vector is null, if a component is null or not finite, or if the norm is so large
    that inner products could overflow 64 bits. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. Other columns are ignored.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # NaN compares above every number and null comparisons yield null, so this covers null, non-finite and overflow.
    is_valid = (
        F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x) < _MAX_SQUARED_NORM
    )
    return (
        embeddings.filter(F.isnotnull("vec_id") & is_valid)
        .select(
            F.col("vec_id").cast("long"),
            F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
        )
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


class SearchResults(NamedTuple):
    """Each query's top-k ``rows`` and ``scores``, and the ``depth`` at which its scan of the sorted lists stopped."""

    rows: np.ndarray
    scores: np.ndarray
    depth: np.ndarray


def _select_top_k(
    scores: np.ndarray, rows: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's ``k`` highest scores and their row indices, breaking ties by the smaller index."""
    query_idx, col_idx = np.nonzero(
        scores >= np.partition(scores, -k, axis=1)[:, -k, None]
    )
    order = np.lexsort(
        (rows[query_idx, col_idx], ~scores[query_idx, col_idx], query_idx)
    )
    top_k = order[concat_ranges(np.bincount(query_idx)) < k]
    return scores[query_idx[top_k], col_idx[top_k]].reshape(-1, k), rows[
        query_idx[top_k], col_idx[top_k]
    ].reshape(-1, k)


def _scan_sorted_lists(
    queries: np.ndarray,
    barred: np.ndarray,
    vectors: np.ndarray,
    sorted_rows: np.ndarray,
    sorted_values: np.ndarray,
    k: int,
) -> SearchResults:
    """Scan the per-dimension sorted lists for a batch of queries in lockstep until every query has terminated."""
    positive = np.maximum(queries, 0).astype(float)
    negative = np.minimum(queries, 0).astype(float)
    magnitude = (positive - negative) @ np.maximum(-sorted_values[0], sorted_values[-1])
    # Doubles multiply much faster than integers, and are exact while the sums stay small enough.
    exact_dtype = float if magnitude.max() < 2**52 else np.int64

    results = SearchResults(
        np.full((len(queries), k), -1),
        np.full((len(queries), k), _SENTINEL_SCORE),
        np.zeros(len(queries), int),
    )
    active = np.arange(len(queries))
    seen = np.zeros(len(vectors), bool)
    depth = 0
    while len(active) and not seen.all():
        step = slice(depth, min(depth + 1 + depth // 2, len(vectors)))
        accessed = np.zeros(len(vectors), bool)
        accessed[sorted_rows[::-1][step, (queries[active] > 0).any(axis=0)]] = True
        accessed[sorted_rows[step, (queries[active] <= 0).any(axis=0)]] = True
        new_rows = np.flatnonzero(accessed & ~seen)
        seen = seen | accessed
        depth = step.stop

        scores = (
            queries[active].astype(exact_dtype)
            @ vectors[new_rows].T.astype(exact_dtype)
        ).astype(np.int64)
        scores[barred[active, None] == new_rows] = _SENTINEL_SCORE
        rows = np.hstack(
            [results.rows[active], np.broadcast_to(new_rows, scores.shape)]
        )
        results.scores[active], results.rows[active] = _select_top_k(
            np.hstack([results.scores[active], scores]), rows, k
        )
        results.depth[active] = depth

        upper_bound = (
            positive[active] @ sorted_values[-depth]
            + negative[active] @ sorted_values[depth - 1]
            + 1e-12 * magnitude[active]
        )
        active = active[results.scores[active, -1] <= upper_bound]
    return results


def threshold_algorithm(
    queries: np.ndarray, vectors: np.ndarray, k: int, barred: np.ndarray
) -> SearchResults:
    """Find the top ``k`` integer vectors for each query. ``barred`` is the row to exclude for each query, or -1.

    Each sorted list is scanned in descending order if the query component is positive, and ascending otherwise. Every
    vector seen is scored in full. No unseen vector can score above the weighted sum of the values at the current depth,
    so a query terminates once its k-th score exceeds that bound. The bound is padded by the worst-case rounding error.
    """
    sorted_rows = np.argsort(vectors, axis=0)
    sorted_values = np.take_along_axis(vectors, sorted_rows, axis=0).astype(float)
    batch_size = max(_SCORES_PER_BATCH // len(vectors), 1)
    batches = (
        slice(start, start + batch_size) for start in range(0, len(queries), batch_size)
    )
    results = [
        _scan_sorted_lists(
            queries[batch], barred[batch], vectors, sorted_rows, sorted_values, k
        )
        for batch in batches
    ]
    return SearchResults(*map(np.concatenate, zip(*results)))


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _search_tile(queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not len(queries) or not len(shard):
        return pa.table(
            dict.fromkeys(["query_id", "vec_id", "score"], np.zeros(0, np.int64))
        )
    shard = shard.sort_by("vec_id")
    query_ids = queries["query_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    width = max(
        1,
        *(
            pc.max(pc.list_value_length(column)).as_py()
            for column in (queries["query"], shard["vector"])
        ),
    )
    self_rows = np.where(
        np.isin(query_ids, vec_ids), vec_ids.searchsorted(query_ids), -1
    )
    results = threshold_algorithm(
        _to_matrix(queries["query"], width),
        _to_matrix(shard["vector"], width),
        k,
        self_rows,
    )
    is_match = results.scores > _SENTINEL_SCORE
    match_query_ids = np.repeat(query_ids, is_match.sum(axis=1))
    return pa.table(
        {
            "query_id": match_query_ids,
            "vec_id": vec_ids[results.rows[is_match]],
            "score": results.scores[is_match],
        }
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_size: int = 32_768,
    block_size: int = 32_768,
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs must come from ``quantize``, which handles nulls and duplicate ids. A query never matches the vector
    with its own id. Ties are broken by the smaller id, a query returns fewer rows if fewer vectors are available, and
    vectors of different lengths are zero-padded. If either input is empty, so is the result.
    """
    add_package_to_worker_path(vectors.sparkSession)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(queries.count() / block_size), 1)
    n_shards = max(
        math.ceil(vectors.count() / shard_size), math.ceil(parallelism / n_blocks)
    )

    def assign_tiles(
        df: DataFrame,
        partition_col: str,
        n_partitions: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        partitioned = df.withColumn(
            partition_col,
            F.pmod(F.xxhash64(df.columns[0]), F.lit(n_partitions)).cast("int"),
        )
        return partitioned.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )

    query_tiles = assign_tiles(
        queries.select("vec_id", "vector").toDF("query_id", "query"),
        "block",
        n_blocks,
        "shard",
        n_shards,
    )
    vector_tiles = assign_tiles(
        vectors.select("vec_id", "vector"), "shard", n_shards, "block", n_blocks
    )
    cogrouped = query_tiles.groupBy("block", "shard").cogroup(
        vector_tiles.groupBy("block", "shard")
    )
    candidates = cogrouped.applyInArrow(
        partial(_search_tile, k=k), "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )

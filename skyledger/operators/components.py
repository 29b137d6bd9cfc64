"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import add_package_to_worker_path, materialize_as_parquet


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its leader: the node with the lowest hash among itself and its neighbours."""
    candidates = [
        F.struct(F.xxhash64(F.lit(seed), c).alias("hash"), F.col(c).alias("node"))
        for c in edges.columns
    ]
    return (
        edges.select(
            F.explode(F.array(*edges.columns)).alias("node"),
            F.least(*candidates).alias("ticket"),
        )
        .groupBy("node")
        .agg(F.min("ticket")["node"].alias("component"))
    )


def _relabel(df: DataFrame, id_col: str, leaders: DataFrame) -> DataFrame:
    joined = df.join(
        leaders.select(
            F.col("node").alias(id_col), F.col("component").alias("_leader")
        ),
        id_col,
        "left",
    )
    return joined.withColumn(id_col, F.coalesce("_leader", id_col)).drop("_leader")


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = pa.Table.from_batches(batches)
    parents = {}

    def find(node: object) -> object:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node], node = parents[parent], parent
        return node

    for src, dst in zip(*edges.to_pydict().values()):
        parents[find(src)] = find(dst)
    dtype = edges["one"].type
    yield pa.record_batch(
        {
            "node": pa.array(list(parents), dtype),
            "component": pa.array(map(find, parents), dtype),
        }
    )


def _solve_in_single_partition(edges: DataFrame) -> DataFrame:
    add_package_to_worker_path(edges.sparkSession)
    return edges.coalesce(1).mapInArrow(
        _union_find, edges.toDF("node", "component").schema
    )


def connected_components(edges: DataFrame, max_local_edges: int = 0) -> DataFrame:
    """Return each ``node`` and its ``component`` label, given undirected edges in columns ``one`` and ``other``.

    Each iteration contracts nodes into their leaders, shrinking the graph by a constant factor regardless of
    topology. Even a long chain therefore takes O(log n) iterations, each cheaper than the last. Once at most
    ``max_local_edges`` edges remain, a single task finishes the computation with union-find.
    """
    mappings: list[DataFrame] = []
    edges = materialize_as_parquet(edges.select("one", "other"))
    while (edge_count := edges.count()) or not mappings:
        if 0 < edge_count <= max_local_edges:
            mappings.append(materialize_as_parquet(_solve_in_single_partition(edges)))
            break
        leaders = materialize_as_parquet(_choose_leaders(edges, seed=len(mappings)))
        mappings.append(leaders)
        contracted = _relabel(_relabel(edges, "one", leaders), "other", leaders).filter(
            F.col("one") != F.col("other")
        )
        endpoints = F.least("one", "other").alias("one"), F.greatest(
            "one", "other"
        ).alias("other")
        edges = materialize_as_parquet(contracted.select(*endpoints).distinct())

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _relabel(mapping, "component", labels)
    return labels.select("node", "component")

"""Connected components by exact Jaccard similarity within candidate groups (families), without materializing pairs.

A group that fits in a block is handled with one matrix product. Larger groups are first pruned in two exact steps:
members similar to a central member are connected to it, and members with too many unique elements to match anything
are dropped. Only the unresolved members are compared with the rest, one pair of blocks per task.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.corpus import join_narrow_table
from skyledger.llm.words import mark_run_starts
from skyledger.operators.components import connected_components
from skyledger.operators.joins import salted_join
from skyledger.session import add_package_to_worker_path, materialize_as_parquet

# Fixed overhead added to each member's element count, so that the block weight limits both members and elements.
MEMBER_WEIGHT = 512
BLOCK_WEIGHT = 2**19

# The similarity graph is contracted across the cluster until it has shrunk to this many edges.
EDGES_PER_TASK = 100_000

_ELEMENTS_PER_MATMUL = 2048


def is_similar(overlap, size, other_size, percent: int):
    """Check whether two sets sharing ``overlap`` elements meet the Jaccard threshold. Accepts columns or arrays."""
    return (100 + percent) * overlap >= percent * (size + other_size)


def _pairwise_intersection_sizes(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the intersection size of each pair of different sets. Elements found in only one set are skipped."""
    order = np.argsort(elements)
    is_run_start = mark_run_starts(elements[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    rows = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    overlaps = np.zeros((len(sizes), len(sizes)), np.int32)
    boundaries = np.flatnonzero(mark_run_starts(columns // _ELEMENTS_PER_MATMUL))
    for row, column in zip(
        np.split(rows, boundaries)[1:],
        np.split(columns % _ELEMENTS_PER_MATMUL, boundaries)[1:],
    ):
        incidence = np.zeros((len(sizes), column[-1] + 1), np.float32)
        incidence[row, column] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps


def _tile_components(members: pa.Table, percent: int) -> pa.Table:
    members = members.sort_by("node")
    nodes = members["node"].to_numpy()
    sizes = pc.list_value_length(members["elements"]).to_numpy().astype(np.int64)
    overlaps = _pairwise_intersection_sizes(
        pc.list_flatten(members["elements"]).to_numpy(), sizes
    )
    roots = np.full(len(nodes), -1)
    for root in range(len(nodes)):
        if roots[root] < 0:
            roots[root], stack = root, [root]
            while stack:
                member = stack.pop()
                is_neighbor = is_similar(
                    overlaps[member].astype(np.int64), sizes[member], sizes, percent
                )
                unvisited = np.flatnonzero(is_neighbor & (roots < 0))
                roots[unvisited] = root
                stack += unvisited.tolist()
    return pa.table({"node": nodes, "component": nodes[roots]})


def _compute_components_by_tile(
    members: DataFrame, tile_keys: list[str], percent: int
) -> DataFrame:
    def find_components(rows: pa.Table) -> pa.Table:
        return _tile_components(rows, percent)

    add_package_to_worker_path(members.sparkSession)
    return (
        members.select(*tile_keys, "node", "elements")
        .groupBy(*tile_keys)
        .applyInArrow(find_components, "node long, component long")
    )


def _set_size(column_name: str = "elements") -> Column:
    return F.size(column_name).cast("long")


def _prune_members(members: DataFrame, percent: int) -> DataFrame:
    """Drop members that cannot match any other, and set ``centre`` for those similar to their group's centre."""
    unique_counts = (
        members.select("family", "node", F.explode("elements").alias("element"))
        .groupBy("family", "element")
        .agg(F.count("*").alias("holders"), F.min("node").alias("node"))
        .filter(F.col("holders") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("own"))
    )
    members_with_counts = materialize_as_parquet(
        members.join(unique_counts, "node", "left").fillna({"own": 0})
    )
    representative = F.min(F.struct("own", -F.col("copies"), "node", "elements"))
    centres = members_with_counts.groupBy("family").agg(
        representative["node"].alias("centre"),
        representative["elements"].alias("centre_elements"),
        F.min(_set_size()).alias("smallest"),
    )
    max_overlap = _set_size() - F.col("own")
    centre_overlap = F.size(F.array_intersect("elements", "centre_elements")).cast(
        "long"
    )
    matches_centre = is_similar(
        centre_overlap, _set_size(), _set_size("centre_elements"), percent
    )
    return (
        salted_join(members_with_counts, centres, ["family"], spread_by="node")
        .filter(
            is_similar(
                max_overlap, _set_size(), F.greatest("smallest", max_overlap), percent
            )
        )
        .select(
            "family",
            "node",
            "elements",
            F.when(matches_centre, F.col("centre")).alias("centre"),
        )
    )


def _compute_large_group_components(
    members: DataFrame, percent: int, block_weight: int
) -> DataFrame:
    members = materialize_as_parquet(_prune_members(members, percent))
    is_unresolved = F.isnull("centre")

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, _set_size() + MEMBER_WEIGHT).otherwise(0))
            / block_weight
        )

    block_counts = members.groupBy("family").agg(
        count_blocks(is_unresolved).alias("open"),
        count_blocks(~is_unresolved).alias("settled"),
    )
    n_unresolved = F.col("open")
    n_resolved = F.col("settled")
    node_hash = F.xxhash64("node")
    # Pair unresolved blocks with every block. Resolved blocks are already connected, so never pair them together.
    tiled_members = (
        salted_join(
            members, block_counts.filter(n_unresolved > 0), ["family"], spread_by="node"
        )
        .withColumn(
            "block",
            F.when(is_unresolved, F.pmod(node_hash, n_unresolved)).otherwise(
                n_unresolved + F.pmod(node_hash, n_resolved)
            ),
        )
        .withColumn(
            "met",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(is_unresolved, n_unresolved + n_resolved).otherwise(
                        n_unresolved
                    )
                    - 1,
                )
            ),
        )
        .withColumns(
            {"row": F.least("block", "met"), "column": F.greatest("block", "met")}
        )
    )
    tile_edges = _compute_components_by_tile(
        tiled_members, ["family", "row", "column"], percent
    ).toDF("one", "other")
    edges = tile_edges.union(members.select("node", "centre")).filter(
        F.col("one") != F.col("other")
    )
    return connected_components(edges, EDGES_PER_TASK)


def exact_components(
    members: DataFrame, percent: int, block_weight: int = BLOCK_WEIGHT
) -> DataFrame:
    """Find connected components in each group, linking members with a Jaccard similarity of at least ``percent``.

    ``members`` is a materialized table of ``family``, a unique ``node``, its number of ``copies`` and its distinct
    ``elements``. Returns ``node`` and ``component`` (a representative node). Isolated members may be omitted.
    """
    weights = members.groupBy("family").agg(
        F.sum(_set_size() + MEMBER_WEIGHT).alias("weight")
    )
    large_groups = materialize_as_parquet(
        weights.filter(F.col("weight") > 2 * block_weight)
    )
    small_group_components = _compute_components_by_tile(
        join_narrow_table(members, large_groups, "family", "anti"), ["family"], percent
    )
    if large_groups.isEmpty():
        return small_group_components
    return small_group_components.unionByName(
        _compute_large_group_components(
            join_narrow_table(members, large_groups, "family", "semi"),
            percent,
            block_weight,
        )
    )

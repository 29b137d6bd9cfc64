"""Exact geospatial proximity searches that remain efficient in dense areas.

Locations are rows with ``latitude`` and ``longitude``. Their distinct coordinates are indexed into cubic cells
in Earth-centred (ECEF) space, and cells are subdivided until none holds more than ``capacity`` points.
A search joins neighbouring cells and prunes them by bounding box before expanding them, which avoids
pairwise comparisons between a dense city and everything around it.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import total
from skyledger.functions.geo import EARTH_RADIUS_KM, chord_km, to_ecef_km, haversine_km
from skyledger.operators.components import connected_components
from skyledger.operators.dedup import top_n_per_key
from skyledger.operators.joins import salted_join
from skyledger.schemas import COORDINATES
from skyledger.session import materialize_as_parquet

CELL_CAPACITY = 64

_AXES = ("x", "y", "z")
_CELL_TYPE = "struct<level: int, x: bigint, y: bigint, z: bigint>"
_SPLIT_FACTOR = 4
_MAX_LEVELS = 14
# One micrometre, so rounding errors never prune a cell that lies exactly at the distance limit.
_TOLERANCE_KM = 1e-9


@dataclass(frozen=True)
class _CellTree:
    """Spatial index. Each node has a ``cell``, a bounding box and a sample point (``place``). Leaves are points."""

    roots: DataFrame
    children: DataFrame
    root_km: float
    levels: int


def _distinct_points(locations: DataFrame) -> DataFrame:
    ecef_cols = to_ecef_km(F.col("latitude"), F.col("longitude"))
    return (
        locations.select(*COORDINATES)
        .distinct()
        .withColumns(ecef_cols)
        .dropna(subset=list(_AXES))
    )


def _cell(root_km: float, level: int) -> Column:
    indices = (
        F.floor(F.col(axis) / (root_km / _SPLIT_FACTOR**level)) for axis in _AXES
    )
    return F.struct(F.lit(level), *indices).cast(_CELL_TYPE)


def _node(cell: Column, low: Column, high: Column, sample_point: Column) -> Column:
    return F.struct(
        cell.alias("cell"),
        low.alias("low"),
        high.alias("high"),
        sample_point.alias("place"),
    )


def _point_node() -> Column:
    """Build a leaf node for a point. Its synthetic cell at level -1 has no children and avoids null-key join skew."""
    leaf_cell = F.struct(F.lit(-1), *map(F.xxhash64, _AXES)).cast(_CELL_TYPE)
    return _node(leaf_cell, F.struct(*_AXES), F.struct(*_AXES), F.struct(*COORDINATES))


def _build_tree(points: DataFrame, root_km: float, capacity: int) -> _CellTree:
    low, high = (
        F.struct(*(agg_func(axis).alias(axis) for axis in _AXES))
        for agg_func in (F.min, F.max)
    )
    cell_node = _node(F.col("cell"), low, high, F.min(F.struct(*COORDINATES))).alias(
        "node"
    )
    levels, leaves = [], []
    points = points.withColumn("cell", F.lit(None).cast(_CELL_TYPE))
    while True:
        points = points.withColumns(
            {"parent": F.col("cell"), "cell": _cell(root_km, len(levels))}
        )
        cells = materialize_as_parquet(
            points.groupBy("parent", "cell").agg(cell_node, F.count("*").alias("size"))
        )
        levels.append(cells.select("parent", "node"))
        cells_to_split = cells.filter(F.col("size") > capacity).select("cell")
        if len(levels) == _MAX_LEVELS or cells_to_split.isEmpty():
            leaves.append(points)
            break
        leaves.append(points.join(cells_to_split, "cell", "left_anti"))
        points = materialize_as_parquet(
            points.join(cells_to_split, "cell", "left_semi")
        )
    leaves = [
        leaf.select(F.col("cell").alias("parent"), _point_node().alias("node"))
        for leaf in leaves
    ]
    return _CellTree(
        levels[0].select("node"),
        reduce(DataFrame.union, levels[1:] + leaves),
        root_km,
        len(levels),
    )


def _min_distance_km() -> Column:
    """Return a lower bound on the distance between any point in node ``one`` and any point in node ``other``."""
    gaps = (
        F.expr(
            f"greatest(one.low.{a} - other.high.{a}, other.low.{a} - one.high.{a}, 0)"
        )
        for a in _AXES
    )
    half_chord = F.sqrt(total(gap * gap for gap in gaps)) / 2
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.least(half_chord / EARTH_RADIUS_KM, F.lit(1.0)))
        - _TOLERANCE_KM
    )


def _sample_distance_km() -> Column:
    """Return the distance between the sample points of nodes ``one`` and ``other``."""
    return haversine_km(F.col("one.place"), F.col("other.place"))


def _join_nearby_roots(nodes: DataFrame, tree: _CellTree, max_km: float) -> DataFrame:
    """Join each node (``one``) to the root cells (``other``) that may contain a point within ``max_km``."""
    radius_km = max_km + _TOLERANCE_KM
    for axis in _AXES:
        min_index = F.floor((F.col(f"one.low.{axis}") - radius_km) / tree.root_km)
        max_index = F.floor((F.col(f"one.high.{axis}") + radius_km) / tree.root_km)
        nodes = nodes.withColumn(axis, F.explode(F.sequence(min_index, max_index)))
    candidate_cells = nodes.select(
        "one", F.struct(F.lit(0), *_AXES).cast(_CELL_TYPE).alias("cell")
    )
    roots = tree.roots.select("node.cell", F.col("node").alias("other"))
    return (
        candidate_cells.join(roots, "cell")
        .drop("cell")
        .filter(_min_distance_km() <= max_km)
    )


def _expand_cells(
    pairs: DataFrame, side: str, tree: _CellTree, max_km: float
) -> DataFrame:
    """Replace the cell on one side of each pair with its children, pruning pairs more than ``max_km`` apart."""
    cell = F.col(f"{side}.cell")
    joined = pairs.join(tree.children, cell == F.col("parent"), "left")
    return (
        joined.withColumn(side, F.coalesce("node", side))
        .drop("parent", "node")
        .filter(_min_distance_km() <= max_km)
    )


def nearest_neighbours(
    origins: DataFrame,
    targets: DataFrame,
    target_id: str,
    k: int,
    max_km: float,
    capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Join each origin to its ``k`` nearest targets within ``max_km``, breaking ties by lowest id.

    The first column of ``origins`` is its identifier. Adds ``target_id``, ``distance_km`` and ``nearness``
    (a 1-based rank), which are null if no target is in range.
    """
    tree = _build_tree(_distinct_points(targets), max_km, capacity)
    pairs = _join_nearby_roots(
        _distinct_points(origins).select(_point_node().alias("one")), tree, max_km
    )
    distance_window = Window.partitionBy("one.place").orderBy(_sample_distance_km())
    # Every node contains a point, so the k-th smallest sample distance is an upper bound on the search radius.
    kth_distance = F.nth_value(_sample_distance_km(), k).over(
        distance_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    for level in range(tree.levels):
        if level > 0:
            bounded_pairs = pairs.withColumn(
                "limit", F.coalesce(kth_distance, F.lit(max_km))
            )
            pairs = bounded_pairs.filter(_min_distance_km() <= F.col("limit")).drop(
                "limit"
            )
        pairs = _expand_cells(pairs, "other", tree, max_km)

    lowest_ids = top_n_per_key(
        targets.select(*COORDINATES, target_id), COORDINATES, k, "copy", target_id
    )
    candidates = pairs.select(
        F.col("one.place").alias("origin"),
        "other.place.*",
        _sample_distance_km().alias("distance_km"),
    )
    candidates_with_ids = candidates.join(lowest_ids, list(COORDINATES)).select(
        "origin.*", target_id, "distance_km"
    )
    nearest = top_n_per_key(
        candidates_with_ids, COORDINATES, k, "nearness", "distance_km", target_id
    )
    return salted_join(
        origins, nearest, list(COORDINATES), spread_by=origins.columns[0], how="left"
    )


def _find_connected_cells(tree: _CellTree, max_km: float) -> DataFrame:
    """Return root cell pairs linked by two points within ``max_km``. A pair's search stops at the first match."""
    root_cols = ["one_root", "other_root"]
    pairs = (
        _join_nearby_roots(tree.roots.select(F.col("node").alias("one")), tree, max_km)
        .withColumns({"one_root": F.col("one.cell"), "other_root": F.col("other.cell")})
        .filter(F.col("one_root") < F.col("other_root"))
    )
    edges = []
    for _ in range(tree.levels):
        pairs = materialize_as_parquet(pairs)
        edges.append(pairs.filter(_sample_distance_km() <= max_km).select(*root_cols))
        unresolved_pairs = pairs.join(edges[-1], root_cols, "left_anti")
        pairs = _expand_cells(
            _expand_cells(unresolved_pairs, "one", tree, max_km), "other", tree, max_km
        )
    edges.append(pairs.filter(_sample_distance_km() <= max_km).select(*root_cols))
    return reduce(DataFrame.union, edges).distinct().toDF("one", "other")


def with_proximity_group(
    df: DataFrame, output_col: str, max_km: float, capacity: int = CELL_CAPACITY
) -> DataFrame:
    """Label each location with its connected component, where edges link locations at most ``max_km`` apart.

    Root cells are sized so that all points in a cell are within ``max_km`` of each other, so only cells need
    to be linked. The label is null for non-finite coordinates.
    """
    root_km = (chord_km(max_km) - _TOLERANCE_KM) / math.sqrt(3)
    points = materialize_as_parquet(_distinct_points(df))
    components = connected_components(
        _find_connected_cells(_build_tree(points, root_km, capacity), max_km)
    )
    labels = (
        points.withColumn("node", _cell(root_km, 0))
        .join(components, "node", "left")
        .select(*COORDINATES, F.coalesce("component", "node").alias(output_col))
    )
    return df.join(labels, list(COORDINATES), "left")

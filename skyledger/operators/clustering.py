"""Deterministic k-means clustering that is independent of input partitioning."""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centre = Sequence[float]

_MAX_ITERATIONS = 500


def _nearest_centre(features: Sequence[str], centres: Sequence[Centre]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centre and that centre's ``index``."""
    candidates = []
    for index, centre in enumerate(centres):
        distance_sql = " + ".join(
            f"pow({name} - {float(value)!r}D, 2)"
            for name, value in zip(features, centre)
        )
        candidates.append(f"named_struct('distance', {distance_sql}, 'index', {index})")
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _init_centres(
    df: DataFrame, id_col: str, features: Sequence[str], centres: list[Centre], k: int
) -> list[Centre]:
    """Extend ``centres`` to ``k`` using k-means++ with hash-based sampling, or until no distinct points remain."""
    uniform = (F.pmod(F.xxhash64(id_col), F.lit(2**32)) + 0.5) / 2**32
    while len(centres) < k:
        weight = (
            _nearest_centre(features, centres)["distance"] if centres else F.lit(1.0)
        )
        next_centre = (
            df.filter(weight > 0)
            .orderBy(-F.log(uniform) / weight, id_col)
            .select(*features)
            .first()
        )
        if next_centre is None:
            break
        centres = [*centres, tuple(next_centre)]
    return centres


def fit_kmeans(
    df: DataFrame,
    id_col: str,
    features: Sequence[str],
    k: int,
    tolerance: float = 0.005,
) -> Column:
    """Run Lloyd's algorithm on points identified by ``id_col`` and return a cluster assignment expression.

    Produces ``k`` non-empty clusters, or one per distinct point if there are fewer. ``tolerance`` is the maximum
    fraction of points that may be closer to another cluster's mean than to their own. Each iteration runs one
    aggregation over ``df``, which should be materialized, and collects at most ``k**2`` rows.
    """
    prev_centres = centres = _init_centres(df, id_col, features, [], k)
    if not centres:
        return F.lit(0)
    for _ in range(_MAX_ITERATIONS):
        prev_cluster, new_cluster = (
            _nearest_centre(features, c)["index"] for c in (prev_centres, centres)
        )
        transitions = (
            df.groupBy(prev_cluster.alias("before"), new_cluster.alias("after"))
            .agg(
                F.count("*").alias("size"), F.array(*map(F.avg, features)).alias("mean")
            )
            .collect()
        )
        reassigned_count = sum(
            row.size for row in transitions if row.before != row.after
        )
        if prev_centres is not centres and reassigned_count <= tolerance * sum(
            row.size for row in transitions
        ):
            return prev_cluster

        transitions_by_cluster = defaultdict(list)
        for row in sorted(transitions):
            transitions_by_cluster[row.after].append(row)
        means = [
            np.average(
                [row.mean for row in group], axis=0, weights=[row.size for row in group]
            )
            for _, group in sorted(transitions_by_cluster.items())
        ]
        if len(means) < len(centres):
            prev_centres = centres = _init_centres(df, id_col, features, means, k)
        else:
            prev_centres, centres = centres, means
    raise RuntimeError(f"The clusters did not settle in {_MAX_ITERATIONS} passes.")

"""MinHash signatures and an LSH forest for candidate pair generation (Bawa, Condie and Ganesan, WWW 2005).

Each tree sorts the sets by a different rotation of their signature, so sets with a long common prefix are adjacent.
Large buckets (regions) are split on a longer prefix, which bounds the number of neighbours per set. Similar sets can
end up far apart under an oversized root, so callers that need all pairs must also search the sets under those roots.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.corpus import join_narrow_table
from skyledger.llm.tasks import Batches, to_byte_matrix, map_batches
from skyledger.llm.words import mix64


@dataclass(frozen=True)
class LSHForest:
    """LSH forest parameters.

    Neighbours share a prefix of at least ``root_depth`` values in a tree. Another ``extra_depth`` levels are used to
    split regions with more than ``region_size`` sets. With the defaults, two sets of Jaccard similarity 0.85 share
    no root with probability 8e-7; at 0.8 it is 7e-5. Sets that share only oversized roots might not be neighbours.
    """

    trees: int = 24
    root_depth: int = 5
    extra_depth: int = 16
    region_size: int = 8

    @property
    def signature_length(self) -> int:
        return self.trees * self.root_depth

    def sign(self, hash_sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit root per tree and a MinHash signature (one byte per value) for each non-empty hash set."""
        hashes = (np.concatenate(hash_sets) >> 32).astype(np.uint32)
        starts = np.cumsum([0, *map(len, hash_sets[:-1])])
        multipliers = (
            mix64(np.arange(1, self.signature_length + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        permuted = np.empty_like(hashes)
        minhashes = [
            np.minimum.reduceat(np.multiply(hashes, factor, out=permuted), starts)
            for factor in multipliers
        ]
        signatures = np.column_stack(minhashes).astype(np.uint64)
        roots = mix64(np.arange(self.trees, dtype=np.uint64))
        for level in range(self.root_depth):
            roots = mix64(roots + signatures[:, level :: self.root_depth])
        return roots.view(np.int64), mix64(signatures).astype(np.uint8)


def _neighbour_positions(
    roots: np.ndarray, paths: np.ndarray, region_size: int
) -> np.ndarray:
    """Return index pairs of sorted entries that are adjacent under the same root or belong to the same region.

    An entry's region is its shortest prefix shared by at most ``region_size`` entries.
    """
    level_matches = np.column_stack([roots[1:] == roots[:-1], paths[1:] == paths[:-1]])
    prefix_lengths = np.logical_and.accumulate(level_matches, axis=1).sum(
        axis=1, dtype=np.int16
    )
    window_prefix_lengths = sliding_window_view(
        np.pad(prefix_lengths, region_size), region_size
    ).min(axis=1)
    oversized_depth = sliding_window_view(window_prefix_lengths, region_size + 1).max(
        axis=1
    )

    pairs = [np.flatnonzero(prefix_lengths)[:, None] + [0, 1]]
    pair_prefix_lengths = prefix_lengths
    for offset in range(2, min(region_size, len(roots))):
        pair_prefix_lengths = np.minimum(
            pair_prefix_lengths[:-1], prefix_lengths[offset - 1 :]
        )
        pairs.append(
            np.flatnonzero(pair_prefix_lengths > oversized_depth[:-offset])[:, None]
            + [0, offset]
        )
    return np.concatenate(pairs)


def _scan_trees(batches: Batches, forest: LSHForest) -> Batches:
    overlap = []
    for batch in batches:
        entries = pa.concat_batches([*overlap, batch])
        overlap = [entries[-2 * forest.region_size :]]
        paths = to_byte_matrix(entries["path"], forest.extra_depth)
        pairs = entries["node"].to_numpy()[
            _neighbour_positions(entries["root"].to_numpy(), paths, forest.region_size)
        ]
        yield pa.record_batch({"one": pairs.min(axis=1), "other": pairs.max(axis=1)})


def find_oversized_roots(nodes: DataFrame, forest: LSHForest) -> DataFrame:
    """Return each ``root`` shared by more than ``forest.region_size`` sets, with its ``count``."""
    counts = nodes.select(F.explode("roots").alias("root")).groupBy("root").count()
    return counts.filter(F.col("count") > forest.region_size)


def find_candidate_pairs(
    nodes: DataFrame, oversized: DataFrame, forest: LSHForest, min_similarity: float
) -> DataFrame:
    """Return neighbour pairs (``one``, ``other``) with at least ``min_similarity`` of their signature values equal.

    ``nodes`` has a unique ``node`` with its ``roots`` and ``signature``, and ``oversized`` is the materialized result
    of ``find_oversized_roots`` on it. The trees are range-partitioned and sorted, which spreads an oversized root over
    many partitions. Any other root stays in one partition, and all its sets are neighbours.
    """
    repeated_signature = F.concat(
        *["signature"] * (2 + forest.extra_depth // forest.signature_length)
    )
    path = F.substring(
        repeated_signature,
        (F.col("tree") + 1) * forest.root_depth + 1,
        forest.extra_depth,
    )
    entries = nodes.select(
        "node", "signature", F.posexplode("roots").alias("tree", "root")
    )
    with_counts = join_narrow_table(
        entries.select("root", path.alias("path"), "node"), oversized, "root", "left"
    )
    partition_keys = "root", *(
        F.when(F.isnotnull("count"), F.col(name)) for name in ("path", "node")
    )
    trees = (
        with_counts.repartitionByRange(*partition_keys)
        .drop("count")
        .sortWithinPartitions("root", "path", "node")
    )
    pairs = map_batches(
        trees, partial(_scan_trees, forest=forest), "one long, other long"
    ).distinct()

    @F.arrow_udf("double")
    def estimate_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        width = forest.signature_length
        return pa.array(
            (to_byte_matrix(left, width) == to_byte_matrix(right, width)).mean(axis=1)
        )

    for side in pairs.columns:
        pairs = pairs.join(
            nodes.select(
                F.col("node").alias(side), F.col("signature").alias(f"{side}_signature")
            ),
            side,
        )
    return pairs.filter(
        estimate_similarity("one_signature", "other_signature") >= min_similarity
    ).select("one", "other")

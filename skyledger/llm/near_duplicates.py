"""Near-duplicate detection based on the Jaccard similarity of word shingles.

1. Deduplicate documents with identical shingle sets, so any number of exact copies needs only one signature.
2. Generate candidate pairs with an LSH forest, and merge approximately similar pairs into candidate groups.
3. The forest generates only some of the pairs under an oversized root. Run all sets under such roots through an
   exact prefix filter, which guarantees that any two similar sets end up in the same candidate group.
4. Verify every edge within a candidate group against the full shingle sets.

False negatives therefore come only from MinHash randomness: two sets share no root, or their signatures greatly
underestimate their similarity.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.corpus import doc_id, join_narrow_table, to_keyed_rows, row_key
from skyledger.llm.lsh_forest import (
    LSHForest,
    find_oversized_roots,
    find_candidate_pairs,
)
from skyledger.llm.prefix_filter import find_similarity_edges
from skyledger.llm.set_families import BLOCK_WEIGHT, EDGES_PER_TASK, exact_components
from skyledger.llm.tasks import (
    Batches,
    to_list_array,
    map_batches,
    iter_text_chunks,
    to_utf8_bytes,
)
from skyledger.llm.words import WordIndex, concat_ranges, mark_run_starts, mix64
from skyledger.operators.components import connected_components
from skyledger.operators.joins import salted_join
from skyledger.session import materialize_as_parquet

# Candidates are grouped at this margin below the similarity threshold: seven standard errors of the default signature.
CANDIDATE_GROUP_MARGIN = 0.25

_SKETCH_SCHEMA = (
    "doc_id long, key struct<id: long, digest: long>, n_shingles long, fingerprint binary, roots array<long>, "
    "signature binary"
)


def compute_shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    Only ASCII letters are lowercased. A non-blank text with fewer than ``width`` words yields a single shingle.
    """
    words = WordIndex([text.lower() for text in texts])
    shingle_counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    starts = np.repeat(words.first, shingle_counts) + concat_ranges(shingle_counts)
    hashes = mix64(
        words.rolling_hashes(
            starts, np.repeat(np.minimum(words.counts, width), shingle_counts)
        )
    )
    return [
        sorted_hashes[mark_run_starts(sorted_hashes)]
        for sorted_hashes in map(
            np.sort, np.split(hashes, np.cumsum(shingle_counts)[:-1])
        )
    ]


def _compute_sketches(batches: Batches, width: int, forest: LSHForest) -> Batches:
    placeholder = np.zeros(1, np.uint64)
    for batch, texts in iter_text_chunks(batches):
        shingle_sets = compute_shingle_sets(texts, width)
        roots, signatures = forest.sign(
            [shingles if len(shingles) else placeholder for shingles in shingle_sets]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "key": batch["key"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "fingerprint": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "roots": to_list_array(
                    roots.ravel(), np.full(len(shingle_sets), forest.trees)
                ),
                "signature": [signature.tobytes() for signature in signatures],
            }
        )


def _add_shingle_sets(batches: Batches, width: int) -> Batches:
    for batch, texts in iter_text_chunks(batches):
        shingle_sets = compute_shingle_sets(texts, width)
        elements = to_list_array(
            np.concatenate(shingle_sets).view(np.int64),
            [len(shingles) for shingles in shingle_sets],
        )
        yield batch.drop_columns("text").append_column("elements", elements)


def _materialize_shingle_sets(
    texts: DataFrame, nodes: DataFrame, width: int
) -> DataFrame:
    """Replace each ``key`` in ``nodes`` with its shingle set, ``elements``, and materialize the result.

    ``nodes`` must already be materialized and unique on ``node``.
    """
    # Duplicate rows share a join key, so keep only one row per node.
    node_texts = (
        join_narrow_table(texts.select("key", "text"), nodes, "key")
        .drop("key")
        .dropDuplicates(["node"])
    )
    schema = f"{node_texts.drop('text').schema.toDDL()}, elements array<long>"
    return materialize_as_parquet(
        map_batches(node_texts, partial(_add_shingle_sets, width=width), schema)
    )


def _find_candidate_groups(
    texts: DataFrame,
    unique_sketches: DataFrame,
    percent: int,
    width: int,
    forest: LSHForest,
) -> DataFrame:
    """Return each candidate ``node`` with the ``component`` that contains all of its possible matches."""
    oversized_roots = materialize_as_parquet(
        find_oversized_roots(unique_sketches, forest)
    )
    edges = find_candidate_pairs(
        unique_sketches, oversized_roots, forest, percent / 100 - CANDIDATE_GROUP_MARGIN
    )
    if not oversized_roots.isEmpty():
        node_roots = unique_sketches.select(
            "key", "node", F.explode("roots").alias("root")
        )
        oversized_root_nodes = materialize_as_parquet(
            join_narrow_table(node_roots, oversized_roots, "root", "semi")
            .select("key", "node")
            .distinct()
        )
        edges = edges.unionByName(
            find_similarity_edges(
                _materialize_shingle_sets(texts, oversized_root_nodes, width), percent
            )
        )
    return connected_components(edges, EDGES_PER_TASK)


def _assign_representatives(
    docs: DataFrame, percent: int, width: int, forest: LSHForest, block_weight: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``key`` and ``n_shingles``, plus its group representative's key as ``keeper``."""
    texts = docs.select(doc_id(), row_key(), to_utf8_bytes())
    sketches = materialize_as_parquet(
        map_batches(
            texts,
            partial(_compute_sketches, width=width, forest=forest),
            _SKETCH_SCHEMA,
        )
    )
    is_eligible = F.isnotnull("doc_id") & (F.col("n_shingles") > 0)
    unique_sketches = materialize_as_parquet(
        sketches.filter(is_eligible)
        .groupBy("fingerprint")
        .agg(
            F.min(F.struct("key", "roots", "signature")).alias("first"),
            F.count("*").alias("copies"),
        )
        .select(
            F.monotonically_increasing_id().alias("node"),
            "fingerprint",
            "copies",
            "first.*",
        )
    )

    candidate_groups = _find_candidate_groups(
        texts, unique_sketches, percent, width, forest
    )
    group_id = F.col("component").alias("family")
    candidates = materialize_as_parquet(
        unique_sketches.join(candidate_groups, "node").select(
            "key", "node", "copies", group_id
        )
    )
    candidate_sets = _materialize_shingle_sets(texts, candidates, width)

    components = materialize_as_parquet(
        exact_components(candidate_sets, percent, block_weight).join(candidates, "node")
    )
    representatives = components.groupBy("component").agg(F.min("key").alias("keeper"))
    node_lookup = salted_join(
        components, representatives, ["component"], spread_by="node"
    ).select("node", "keeper")
    fingerprint_lookup = unique_sketches.join(node_lookup, "node", "left").select(
        "fingerprint", F.coalesce("keeper", "key").alias("keeper")
    )
    representative_key = (
        F.when(is_eligible, F.col("keeper")).otherwise(F.col("key")).alias("keeper")
    )
    return sketches.join(fingerprint_lookup, "fingerprint", "left").select(
        "doc_id", "key", "n_shingles", representative_key
    )


def find_near_duplicates(
    docs: DataFrame,
    percent: int = 80,
    width: int = 5,
    forest: LSHForest = LSHForest(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Group documents into connected components, linking pairs with a Jaccard similarity of at least ``percent``.

    Returns one row per input row, with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group)
    and ``kept`` (whether that id is the row's own). Null or blank texts have no shingles and no matches, and long
    texts are not truncated. Rows with a null id have no matches either: they get a null ``component_id`` and are
    kept. Rows that share an id are each evaluated on their own text. Other columns are ignored, and empty input
    returns no rows.
    """
    component_id = F.when(F.isnotnull("doc_id"), F.col("keeper.id"))
    return _assign_representatives(docs, percent, width, forest, block_weight).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, width: int = 5, forest: LSHForest = LSHForest()
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` group, preserving all columns regardless of their names.

    The row with the smallest id is kept, with ties broken by the smallest text hash. Among rows with the same id and
    text, including nulls, an arbitrary one is kept.
    """
    assignments = _assign_representatives(docs, percent, width, forest, BLOCK_WEIGHT)
    key_counts = assignments.groupBy(
        "key", (F.col("key") == F.col("keeper")).alias("stays")
    ).count()
    duplicate_keys = materialize_as_parquet(
        key_counts.filter(~F.col("stays") | (F.col("count") > 1))
    )
    keyed_rows = to_keyed_rows(docs)
    deduplicated = join_narrow_table(
        keyed_rows, duplicate_keys.filter("stays"), "key", "semi"
    ).dropDuplicates(["key"])
    return (
        join_narrow_table(keyed_rows, duplicate_keys, "key", "anti")
        .unionByName(deduplicated)
        .select("row.*")
    )

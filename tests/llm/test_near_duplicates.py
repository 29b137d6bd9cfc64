"""Tests for near-duplicate detection against a brute-force, all-pairs reference."""

from collections import Counter
from itertools import combinations

import numpy as np

from skyledger.llm.lsh_forest import _neighbour_positions
from skyledger.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from skyledger.llm.prefix_filter import find_similarity_edges
from skyledger.llm.queries import near_duplicate_groups
from tests.llm.corpora import (
    collect_row_counts,
    apply_random_edits,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    table,
    split_words,
)

COLUMNS = "doc_id", "n_shingles", "component_id", "kept"


def brute_force(rows, threshold_pct: int) -> Counter:
    tokenized = [split_words(lower_ascii(text)) for _, text in rows]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}
        for words in tokenized
    ]
    components = [{index} for index in range(len(rows))]
    for left, right in combinations(
        [i for i, row in enumerate(rows) if row[0] is not None and shingle_sets[i]], 2
    ):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if (
            100 * overlap
            >= threshold_pct
            * (len(shingle_sets[left]) + len(shingle_sets[right]) - overlap)
            and components[left] is not components[right]
        ):
            merged = components[left] | components[right]
            for index in merged:
                components[index] = merged
    min_ids = [min(rows[index][0] for index in component) for component in components]
    return Counter(
        (row[0], len(shingles), min_id, min_id == row[0])
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
    )


def test_sample_matches_brute_force(spark, sample_dir, sample_rows):
    assert collect_row_counts(
        near_duplicate_groups(spark, sample_dir), *COLUMNS
    ) == brute_force(sample_rows, 85)


def test_edge_cases_transitive_chains_and_dense_clusters_match_brute_force(spark):
    base_text = generate_text(1, 130)
    chain_words = split_words(generate_text(2, 500))
    boilerplate = generate_text(3, 90)
    rows = make_edge_case_rows()
    rows += [
        (1_000 + seed, apply_random_edits(base_text, seed, seed % 5))
        for seed in range(300)
    ]
    rows += [
        (2_000 - step, " ".join(chain_words[7 * step : 7 * step + 120]))
        for step in range(50)
    ]
    rows += [
        (3_000 + seed, f"{boilerplate} {generate_text(100 + seed, 3 + seed % 25)}")
        for seed in range(100)
    ]
    # One pair is exactly at the Jaccard threshold (17 of 20 shingles), the other just below it (16 of 19).
    rows += [(4_000 + size, generate_text(4, size)) for size in (21, 24)]
    rows += [(5_000 + size, generate_text(5, size)) for size in (20, 23)]
    expected = brute_force(rows, 85)
    assert (4_024, 20, 4_021, False) in expected and (
        5_023,
        19,
        5_023,
        True,
    ) in expected
    assert (
        collect_row_counts(
            find_near_duplicates(table(spark, rows), 85, block_weight=10_000), *COLUMNS
        )
        == expected
    )


def test_finds_near_duplicates_among_dissimilar_documents_sharing_boilerplate(spark):
    # Each pair shares 68 of 80 shingles. These suffixes make distractors sort between the two in every shared LSH root.
    pairs, distractors = [], []
    for seed, suffix_seeds in {1: (2642, 1157), 2: (35, 2641)}.items():
        boilerplate, start_id = generate_text(seed, 72), 10_000 * seed
        pairs += [
            (10 * seed + i, f"{boilerplate} {generate_text(suffix_seed, 6)}")
            for i, suffix_seed in enumerate(suffix_seeds)
        ]
        distractors += [
            (doc_id, f"{boilerplate} {generate_text(doc_id, 87)}")
            for doc_id in range(start_id, start_id + 1_500)
        ]
    expected = brute_force(pairs, 85) + Counter(
        (doc_id, 155, doc_id, True) for doc_id, _ in distractors
    )
    assert (11, 74, 10, False) in expected and (21, 74, 20, False) in expected
    assert (
        collect_row_counts(
            find_near_duplicates(table(spark, pairs + distractors), 85), *COLUMNS
        )
        == expected
    )


def test_prefix_filter_connects_all_similar_sets(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(14, 21, 900)
    sets = [
        set((100 * (node // 3) + rng.permutation(20)[:size]).tolist())
        for node, size in enumerate(sizes)
    ]
    sets_df = spark.createDataFrame(
        list(enumerate(map(list, sets))), "node long, elements array<long>"
    )
    for threshold_pct in (80, 85):
        labels = np.arange(len(sets))
        for left, right in find_similarity_edges(sets_df, threshold_pct).collect():
            assert sets[left] & sets[right]
            labels[labels == labels[left]] = labels[right]
        for left, right in combinations(range(len(sets)), 2):
            if 100 * len(sets[left] & sets[right]) >= threshold_pct * len(
                sets[left] | sets[right]
            ):
                assert labels[left] == labels[right]


def test_dense_lsh_regions_split_on_longer_prefixes():
    paths = np.array(
        [[0, i // 3, i] for i in range(60)] + [[1, 0, 0], [2, 0, 0], [3, 0, 0]],
        np.uint8,
    )
    pairs = set(
        map(
            tuple,
            _neighbour_positions(
                np.array([7] * 60 + [8] * 3), paths, region_size=4
            ).tolist(),
        )
    )
    adjacent = {(i, i + 1) for i in range(62) if i != 59}
    assert pairs == adjacent | {(i, i + 2) for i in range(0, 63, 3)}


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    docs = table(
        spark,
        make_edge_case_rows()
        + [
            (20, generate_text(20)),
            (20, apply_random_edits(generate_text(20), 1, 1)),
            (21, generate_text(20)),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [1, 2, 3, 4, 5, 7, 8, 9, 10, 11, 11, None, None, -(2**62), 20]
    )


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(table(spark, [])).isEmpty()

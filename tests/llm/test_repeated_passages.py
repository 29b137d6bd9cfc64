"""Tests for repeated passage removal against a brute-force sliding-window reference."""

from collections import Counter

import numpy as np
import pyarrow as pa

from skyledger.llm import repeated_passages
from skyledger.llm.parcels import BucketRouter, decode_shuffle_blocks
from skyledger.llm.queries import passage_removals
from skyledger.llm.queries_sql import PASSAGE_REMOVALS
from skyledger.llm.repeated_passages import (
    _CLAIMS,
    _find_bucket_duplicates,
    remove_repeated_passages,
)
from tests.comparing import assert_matches_sql
from tests.llm.corpora import (
    collect_row_counts,
    make_edge_case_rows,
    generate_text,
    table,
    split_words,
)


def brute_force(rows, width: int) -> Counter:
    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in rows]
    min_doc_ids = {}
    result = Counter()
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for pos in range(len(words) - width + 1):
            min_doc_ids.setdefault(tuple(words[pos : pos + width]), doc_id)
    for doc_id, words in tokenized_docs:
        starts = range(len(words) - width + 1) if doc_id is not None else ()
        removed = {
            pos + i
            for pos in starts
            if min_doc_ids[tuple(words[pos : pos + width])] < doc_id
            for i in range(width)
        }
        boundaries = [
            pos
            for pos in range(len(words) + 1)
            if (pos in removed) != (pos - 1 in removed)
        ]
        remaining_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed
        )
        result[
            doc_id,
            len(words),
            len(removed),
            tuple(zip(boundaries[0::2], boundaries[1::2])),
            remaining_words,
        ] += 1
    return result


def test_edge_cases_and_shared_passages_match_brute_force(spark):
    shared_words = split_words(generate_text(50, 60))
    rows = make_edge_case_rows() + [
        (30, "la " * 200),
        (31, "la " * 70),
        (32, "la " * 49),
        (33, f"{generate_text(33)} {generate_text(33)}"),
    ]
    for i in range(90):
        rows.append(
            (
                100 + i,
                f"{generate_text(100 + i, i)} {' '.join(shared_words[: 45 + i % 16])}\n{generate_text(300 + i, i % 3)}",
            )
        )
    rows += [
        (500, "\t".join([*shared_words, "between", *shared_words])),
        (501, " ".join(shared_words).upper()),
    ]
    deduplicated_rows = remove_repeated_passages(
        table(spark, rows), bucket_bytes=20_000
    ).collect()
    actual = Counter(
        (*row[:3], tuple(map(tuple, row.removed)), tuple(split_words(row.text)))
        for row in deduplicated_rows
    )
    assert actual == brute_force(rows, 50)


def test_preserves_whitespace_in_remaining_text(spark):
    deduplicated_df = remove_repeated_passages(
        table(spark, [(1, "a b c"), (2, " é\n\na b  c\tz\n")]), width=3
    )
    assert collect_row_counts(deduplicated_df, "text") == {
        ("a b c",): 1,
        (" é\n\nz\n",): 1,
    }


def test_finds_bucket_duplicates_across_incremental_merges(monkeypatch):
    monkeypatch.setattr(repeated_passages, "_CLAIMS_PER_MERGE", 10)
    occurrences = np.random.default_rng(0).integers(30, size=(200, 2))
    shuffle_blocks = (
        batch
        for chunk in np.split(occurrences, 20)
        for batch in BucketRouter(3).send(chunk, chunk[:, 0] * 0, _CLAIMS)
    )
    duplicates = decode_shuffle_blocks(
        pa.concat_batches(
            list(_find_bucket_duplicates(shuffle_blocks, BucketRouter(3)))
        )
    )
    expected = {
        (window, doc_id)
        for window, doc_id in occurrences.tolist()
        if doc_id > occurrences[occurrences[:, 0] == window, 1].min()
    }
    assert set(map(tuple, duplicates.tolist())) == expected


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        passage_removals(spark, sample_dir), PASSAGE_REMOVALS, sample_dir
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(table(spark, [])).isEmpty()

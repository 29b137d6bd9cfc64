"""Tests for sequence packing: plans built from length histograms, and lossless round trips of token ids."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.packing import assemble_sequences, pack_documents
from skyledger.llm.packing_plan import (
    pack_nnls,
    pack_best_fit_decreasing,
    nonnegative_least_squares,
    plan_packing,
)
from skyledger.llm.queries import packed_pieces
from skyledger.llm.tokens import ID_TYPE
from tests.llm.corpora import (
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    table,
    token_ids,
)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 10) | st.integers(1, 10**12)))
def test_plan_assigns_every_chunk_exactly_once(histogram):
    packed_counts = Counter()
    for pattern, n_sequences in plan_packing(histogram, 24, 3).items():
        assert sum(pattern) <= 24 and n_sequences > 0
        packed_counts.update(
            {size: count * n_sequences for size, count in Counter(pattern).items()}
        )
    assert packed_counts == histogram


def test_nnls_satisfies_kkt_conditions():
    rng = np.random.default_rng(1)
    columns = rng.random((40, 12))
    target = rng.normal(1, 1, 12)
    solution = nonnegative_least_squares(columns, target)
    neg_gradient = columns @ (target - solution @ columns)
    assert (
        solution.min() >= 0
        and neg_gradient.max() < 1e-8
        and np.abs(neg_gradient[solution > 0]).max() < 1e-8
    )


def test_nnls_finds_exact_packing_missed_by_best_fit_decreasing():
    histogram = {4: 1_000, 3: 2_000}
    assert pack_nnls(histogram, 10, 3) == {(3, 3, 4): 1_000}
    assert pack_best_fit_decreasing(histogram, 10).total() > 1_100


def test_sequences_preserve_all_tokens_of_edge_case_rows(spark, vocabulary):
    rows = (
        make_edge_case_rows()
        + [(100 + seed, generate_text(seed, seed)) for seed in range(80)]
        + [(99, "a " * 127)]
    )
    chunks_df = pack_documents(
        table(spark, rows), vocabulary, window=128, sizes=32, max_padding=1
    )
    sequences = assemble_sequences(chunks_df, 128, pad_id=7)
    actual = Counter()
    for sequence in sequences.collect():
        ids = np.frombuffer(sequence.ids, ID_TYPE)
        *chunks, padding = np.split(ids, np.cumsum(sequence.lengths))
        assert (
            len(ids) == 128
            and len(padding) == 128 - sequence.n_tokens
            and set(padding) <= {7}
        )
        actual.update(zip(sequence.doc_ids, sequence.starts, map(tuple, chunks)))
    encoded = [(doc_id, token_ids(text, vocabulary)) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, start, tuple(ids[start : start + 128]))
        for doc_id, ids in encoded
        for start in range(0, len(ids), 128)
    )
    assert (
        get_physical_plan(sequences.select("*")).count("Exchange hashpartitioning") == 1
    )


@pytest.mark.parametrize(("window", "sizes"), [(128, 32), (125, 48)])
def test_poorly_fitting_duplicates_are_split_without_token_loss(
    spark, vocabulary, window, sizes
):
    rows = [row for row in make_edge_case_rows() if row[0] != 8] + [
        (100 + i, generate_text(1, 35)) for i in range(300)
    ]
    assert (
        0.5 * window < len(token_ids(generate_text(1, 35), vocabulary)) < 0.8 * window
    )
    sequences = assemble_sequences(
        pack_documents(table(spark, rows), vocabulary, window, sizes=sizes), window
    )
    actual, packed = Counter(), sequences.collect()
    for sequence in packed:
        chunks = np.split(
            np.frombuffer(sequence.ids, ID_TYPE), np.cumsum(sequence.lengths)
        )
        assert sequence.n_tokens <= window and min(sequence.lengths) > 0
        for doc_id, start, ids in zip(sequence.doc_ids, sequence.starts, chunks):
            actual.update((doc_id, *token) for token in enumerate(ids.tolist(), start))
    assert actual == Counter(
        (doc_id, *token)
        for doc_id, text in rows
        for token in enumerate(token_ids(text, vocabulary))
    )
    assert sorted(sequence.sequence_id for sequence in packed) == list(
        range(len(packed))
    )
    assert actual.total() > 0.95 * window * len(packed)
    assert (
        get_physical_plan(sequences.select("*")).count("Exchange hashpartitioning") == 1
    )


def test_resplit_chunks_have_correct_checksums(spark, vocabulary):
    ids = np.array(token_ids(generate_text(1, 550), vocabulary), ID_TYPE)
    chunks = pack_documents(
        table(spark, [(doc_id, generate_text(1, 550)) for doc_id in range(200)]),
        vocabulary,
    ).collect()
    assert len(chunks) > 200 and 200 * len(ids) > 0.98 * 2048 * len(
        {chunk.sequence_id for chunk in chunks}
    )
    assert all(
        chunk.ids_crc32 == zlib.crc32(ids[chunk.start : chunk.start + chunk.length])
        for chunk in chunks
    )


def test_sample_is_packed_contiguously_with_low_padding(
    spark, sample_dir, sample_rows, vocabulary
):
    encoded = {
        doc_id: np.array(token_ids(text, vocabulary), ID_TYPE)
        for doc_id, text in sample_rows
    }
    sequence_lengths = defaultdict(int)
    doc_lengths = Counter()
    for chunk in packed_pieces(spark, sample_dir).orderBy("offset").collect():
        ids = encoded[chunk.doc_id]
        assert (chunk.offset, chunk.doc_tokens) == (
            sequence_lengths[chunk.sequence_id],
            len(ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            ids[chunk.start : chunk.start + chunk.length]
        )
        sequence_lengths[chunk.sequence_id] += chunk.length
        doc_lengths[chunk.doc_id] += chunk.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in encoded.items()}
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(
        sequence_lengths.values()
    ) <= 2048 and doc_lengths.total() > 0.99 * 2048 * len(sequence_lengths)


def test_empty_input_yields_no_sequences(spark, vocabulary):
    assert assemble_sequences(pack_documents(table(spark, []), vocabulary)).isEmpty()

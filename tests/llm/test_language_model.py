"""Tests for the language model: exact token counts, normalized probabilities and held-out log-likelihood gains."""

import math
from collections import Counter

import numpy as np
import pytest

from skyledger.llm.language_model import score_documents, train_language_model
from skyledger.llm.log_bilinear import LogBilinear, NormalisedModel, Trainer
from skyledger.llm.queries import language_model_scores
from tests.llm.corpora import (
    collect_row_counts,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    table,
    split_words,
)


def assert_base_scores_match_reference(scores, train_rows, eval_rows):
    def tokenize(text: str | None) -> list:
        return [*split_words(lower_ascii(text)), None]

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = sorted(
        (
            str(doc_id),
            len(tokens),
            sum(t in counts for t in tokens),
            sum(math.log10((counts[t] + 0.1) / smoothed_total) for t in tokens),
        )
        for doc_id, tokens in ((doc_id, tokenize(text)) for doc_id, text in eval_rows)
    )
    actual = sorted(
        (str(row.doc_id), row.n_tokens, row.n_known, row.base_score) for row in scores
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-9
    )


def test_probabilities_sum_to_one_in_every_context():
    rng = np.random.default_rng(0)
    model = LogBilinear(rng.dirichlet(np.ones(7)), 4)
    model.parameters[:] = rng.normal(0, 0.7, len(model.parameters))
    examples = np.indices((7, 7, 7)).reshape(3, -1).T
    totals = (
        np.exp(NormalisedModel.of(model).log_probabilities(examples))
        .reshape(49, 7)
        .sum(axis=1)
    )
    assert totals == pytest.approx(1, rel=1e-4)


def test_noise_contrastive_training_learns_dependency_two_tokens_back():
    examples = np.random.default_rng(0).integers(12, size=(40_000, 3))
    examples[:, 2] = (examples[:, 0] + 1) % 12
    trainer = Trainer(LogBilinear(np.full(12, 1 / 12), 16), seed=0)
    trainer.learn(examples[:-500], steps=200)
    assert (
        np.exp(
            NormalisedModel.of(trainer.model).log_probabilities(examples[-500:])
        ).min()
        > 0.8
    )


def test_sample_counts_are_exact_and_held_out_scores_beat_unigram_baseline(
    spark, sample_dir, sample_rows
):
    scores = language_model_scores(spark, sample_dir).collect()
    held_out = {row.doc_id: row for row in scores if row.held_out}
    assert_base_scores_match_reference(
        scores, [row for row in sample_rows if row[0] not in held_out], sample_rows
    )
    assert {row.train_tokens for row in scores} == {
        sum(row.n_tokens for row in scores if not row.held_out)
    }
    gains = [(row.score - row.base_score) / row.n_tokens for row in held_out.values()]
    assert np.quantile(gains, 0.1) > 0.02


def test_scores_edge_cases_when_most_tokens_need_join_lookup(spark):
    rows = make_edge_case_rows() + [(50, "never seen words"), (51, generate_text(51))]
    model = train_language_model(
        table(spark, make_edge_case_rows()), symbols=8, max_frequent=100
    )
    scores = score_documents(table(spark, rows), model).collect()
    assert 8 < len(model.frequent.value.tokens) < 100
    assert_base_scores_match_reference(scores, make_edge_case_rows(), rows)
    assert all(-math.inf < row.score < 0 for row in scores)


def test_model_trained_on_empty_input_has_no_known_tokens(spark):
    model = train_language_model(table(spark, []))
    scores = score_documents(table(spark, [(1, "a b"), (2, None)]), model)
    assert collect_row_counts(scores, "n_tokens", "n_known", "base_score") == {
        (3, 0, 0.0): 1,
        (1, 0, 0.0): 1,
    }
    assert [row.score for row in scores.collect()] == pytest.approx([0, 0], abs=1e-6)
    assert score_documents(table(spark, []), model).isEmpty()

"""Tests for the attention-based quality classifier: gradients, held-out accuracy and attention weights."""

import numpy as np
import pytest

from skyledger.llm.corpus import read_table
from skyledger.llm.gated_attention import ForwardPass, TrainingConfig
from skyledger.llm.quality_classifier import (
    PASSAGE_WORDS,
    score_quality,
    train_quality_model,
)
from skyledger.llm.queries import quality_scores
from tests.llm.corpora import (
    collect_row_counts,
    make_edge_case_rows,
    generate_text,
    table,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, label int")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    bag_sizes = np.array([3, 1, 4])
    labels = np.array([1.0, 0.0, 0.0])
    initial_weights = TrainingConfig(hidden=4, gates=3).initial_weights(5, 0.5)
    weights = {name: rng.normal(size=x.shape) for name, x in initial_weights.items()}
    instances = rng.normal(size=(8, 5))

    def compute_loss(name: str, delta: np.ndarray) -> float:
        scores = ForwardPass(
            weights | {name: weights[name] + delta}, instances, bag_sizes
        ).scores
        return -np.log(np.where(labels == 1, scores, 1 - scores)).mean()

    for name, gradient in (
        ForwardPass(weights, instances, bag_sizes).gradients(labels).items()
    ):
        delta = 1e-6 * rng.normal(size=gradient.shape)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = read_table(spark, sample_dir, "labels")
    scores = quality_scores(spark, sample_dir)
    confusion = collect_row_counts(
        scores.filter("held_out").join(labels, "doc_id"), "quality", "predicted"
    )
    assert (
        confusion[0, 0] >= 10
        and confusion[0, 1] + confusion[1, 0] <= 0.02 * confusion.total()
    )

    read_table(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_labels = labels.join(scores, "doc_id").selectExpr(
        "doc_id", "if(held_out, 1 - quality, quality) AS quality"
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert collect_row_counts(
        quality_scores(spark, str(tmp_path)), "doc_id", "score"
    ) == collect_row_counts(scores, "doc_id", "score")


def test_attention_peaks_on_low_quality_passage_in_long_document(spark):
    def make_text(seed: int) -> str:
        passages = [
            generate_text(100 * seed + position, PASSAGE_WORDS)
            for position in range(12)
        ]
        if seed % 2:
            passages[seed % 12] = passages[seed % 12].upper()
        return " ".join(passages)

    docs = table(spark, [(seed, make_text(seed)) for seed in range(260)])
    model = train_quality_model(
        docs, make_labels_df(spark, ((seed, 1 - seed % 2) for seed in range(200)))
    )
    for row in score_quality(docs.filter("doc_id >= 200"), model).collect():
        assert (row.score < 0.3) == (row.doc_id % 2 == 1)
        assert row.doc_id % 2 == 0 or np.argmax(row.attention) == row.doc_id % 12


def test_scores_edge_case_rows_despite_invalid_labels(spark):
    docs = table(spark, make_edge_case_rows())
    invalid_labels = [(11, 0), (11, 1), (4, None), (None, 1), (5, 7), (99, 0)]
    labels = make_labels_df(spark, [(1, 0), (8, 1), (10, 1), (10, 1), *invalid_labels])
    scores = score_quality(
        docs, train_quality_model(docs, labels, max_passages=100)
    ).collect()
    score_by_id = {row.doc_id: row.score for row in scores}
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert (
        score_by_id[1] == pytest.approx(score_by_id[2], abs=1e-6)
        and score_by_id[1] < 0.3 < score_by_id[10]
    )


def test_scores_default_to_half_without_labels(spark):
    model = train_quality_model(table(spark, []), make_labels_df(spark, []))
    assert collect_row_counts(
        score_quality(table(spark, [(1, generate_text(1)), (2, None)]), model), "score"
    ) == {(0.5,): 2}
    assert score_quality(table(spark, []), model).isEmpty()

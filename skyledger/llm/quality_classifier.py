"""A document quality classifier using attention-based multiple-instance learning over bags of passages.

Labels are only available at the document level. Attention lets a few low-quality passages determine the score of a
long text, whereas mean pooling would dilute them.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.corpus import doc_id, sample_labelled_documents
from skyledger.llm.gated_attention import ForwardPass, TrainingConfig, Weights
from skyledger.llm.tasks import (
    Batches,
    to_list_array,
    map_batches,
    iter_text_chunks,
    to_utf8_bytes,
)
from skyledger.llm.words import WordIndex, concat_ranges, mark_duplicates_in_group
from skyledger.session import materialize_as_parquet

PASSAGE_WORDS = 64

_WORD_BUCKETS = 128
_BYTE_CLASSES = np.array(
    [
        [code.isupper(), code.islower(), code.isdigit(), not code.isascii()]
        for code in map(int.to_bytes, range(256))
    ],
    np.float32,
)


def extract_passage_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the number of passages in each text.

    Each text is split evenly into passages of at most ``PASSAGE_WORDS`` words; a text with no words yields one
    all-zero row. Features include the relative frequencies of bytes, byte classes and hashed words, as well as
    repetition metrics.
    """
    words = WordIndex(texts)
    passage_counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    num_passages = passage_counts.sum()
    doc_indices = words.owners
    passage_ids = (np.cumsum(passage_counts) - passage_counts)[
        doc_indices
    ] + concat_ranges(words.counts) * passage_counts[doc_indices] // words.counts[
        doc_indices
    ]
    word_counts = np.bincount(passage_ids, minlength=num_passages)
    word_lengths = words.ends - words.starts

    def compute_frequencies(
        row_indices: np.ndarray, codes: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = (
            np.bincount(
                row_indices * num_bins + codes, minlength=num_passages * num_bins
            )
            .reshape(num_passages, num_bins)
            .astype(np.float32)
        )
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    def average_by_passage(values: np.ndarray) -> np.ndarray:
        return np.bincount(passage_ids, values, num_passages) / np.maximum(
            word_counts, 1
        )

    byte_freqs = compute_frequencies(
        np.repeat(passage_ids, word_lengths), words.data[~words.blank], 256
    )
    byte_class_freqs = byte_freqs @ _BYTE_CLASSES
    trigram_starts = words.window_starts(3)
    metrics = [
        np.minimum(word_counts, 1) - byte_class_freqs.sum(axis=1),
        average_by_passage(mark_duplicates_in_group(passage_ids, words.hashes)),
        average_by_passage(
            words.covered(
                trigram_starts[
                    mark_duplicates_in_group(
                        doc_indices[trigram_starts],
                        words.rolling_hashes(trigram_starts, 3),
                    )
                ],
                3,
            )
        ),
        average_by_passage(words.data[words.starts - 1] == ord("\n")),
        np.log1p(average_by_passage(word_lengths)),
        np.log1p(word_counts),
    ]
    word_freqs = compute_frequencies(
        passage_ids, (words.hashes % _WORD_BUCKETS).astype(np.int64), _WORD_BUCKETS
    )
    feature_groups = [
        np.sqrt(byte_freqs),
        np.sqrt(word_freqs),
        byte_class_freqs,
        np.column_stack(metrics),
    ]
    return np.hstack(feature_groups, dtype=np.float32), passage_counts


@dataclass(frozen=True)
class QualityModel:
    """Trained network weights, with the mean (``centre``) and scale (``spread``) used to standardize features."""

    centre: np.ndarray
    spread: np.ndarray
    weights: Weights


def _build_feature_bags(batches: Batches) -> Batches:
    for batch, texts in iter_text_chunks(batches):
        features, passage_counts = extract_passage_features(texts)
        bags = [
            bag.tobytes()
            for bag in np.split(
                features.astype(np.float16), np.cumsum(passage_counts)[:-1]
            )
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "label": batch["label"],
                "size": passage_counts,
                "features": bags,
            }
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4_000,
    max_passages: int = 40_000,
    training_config: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Fit the classifier to ``labels`` (``doc_id`` and a ``label`` of 0 or 1).

    Training uses a hash-based sample of at most ``max_documents`` complete documents and ``max_passages`` passages in
    total. Only this sample is collected to the driver. Null, conflicting and non-binary labels are ignored, and
    duplicate labels count once. With fewer than two classes, every document gets the same score: the smoothed label
    mean.
    """
    binary_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
        F.col("label").isin(0, 1)
    )
    sample = sample_labelled_documents(docs, binary_labels, max_documents).select(
        "doc_id", "label", to_utf8_bytes()
    )
    bags = materialize_as_parquet(
        map_batches(
            sample,
            _build_feature_bags,
            "doc_id long, label int, size long, features binary",
        )
    )
    cumulative_passages = F.sum("size").over(
        Window.orderBy(F.xxhash64("doc_id"), "doc_id")
    )
    budget_flags = bags.filter(F.col("size") <= max_passages).select(
        "doc_id", (cumulative_passages <= max_passages).alias("fits")
    )
    training_table = (
        bags.join(F.broadcast(budget_flags.filter("fits")), "doc_id", "semi")
        .toArrow()
        .sort_by("doc_id")
    )

    empty_passage, _ = extract_passage_features([b""])
    flat_features = np.frombuffer(
        b"".join(training_table["features"].to_pylist()), np.float16
    )
    instances = flat_features.astype(np.float32).reshape(-1, empty_passage.shape[1])
    scaling_sample = instances if len(instances) else empty_passage
    # Add a constant to the standard deviation so scaling does not amplify bytes that are rare in the sample.
    mean = scaling_sample.mean(axis=0)
    scale = scaling_sample.std(axis=0) + 0.1
    instances -= mean
    instances /= scale
    weights = training_config.fit(
        instances,
        training_table["size"].to_numpy(),
        training_table["label"].to_numpy().astype(np.float32),
    )
    return QualityModel(mean, scale, weights)


def _score(batches: Batches, model: QualityModel) -> Batches:
    for batch, texts in iter_text_chunks(batches):
        features, passage_counts = extract_passage_features(texts)
        result = ForwardPass(
            model.weights, (features - model.centre) / model.spread, passage_counts
        )
        attention = to_list_array(result.attention, passage_counts)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": result.scores.astype(float),
                "attention": attention,
            }
        )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id``, quality ``score`` from 0 to 1, and per-passage ``attention`` weights.

    The score depends only on the text, which is never truncated. A null text is scored as a single empty passage.
    Duplicate rows and null ids get no special handling, and empty input returns no rows.
    """
    score_batches = partial(_score, model=model)
    return map_batches(
        docs.select(doc_id(), to_utf8_bytes()),
        score_batches,
        "doc_id long, score double, attention array<float>",
    )

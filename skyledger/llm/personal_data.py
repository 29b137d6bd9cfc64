"""Detect and redact personally identifiable information (PII) by scoring candidate spans with boosted trees.

Candidate generation, feature extraction, scoring and redaction are all row-level expressions, so a corpus is
processed in a single pass in the JVM, with no shuffle and no Python UDFs.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import evaluate_once
from skyledger.llm.array_folds import prefix_scan
from skyledger.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from skyledger.llm.corpus import nested_literal
from skyledger.llm.span_candidates import (
    KINDS,
    find_candidate_spans,
    features,
    is_valid_base_match,
)
from skyledger.session import materialize_as_parquet


@dataclass(frozen=True)
class PIIDetector:
    """A boosted-tree model and, for each PII kind, the minimum probability at which a candidate is redacted."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]


def _calibrate_thresholds(
    holdout: DataFrame, trees: BoostedTrees, false_negative_cost: float
) -> dict[str, float]:
    """Return the threshold with the lowest misclassification cost for each kind, breaking ties toward 0.5."""
    threshold = F.explode(F.lit([step / 20 for step in range(1, 20)])).alias(
        "threshold"
    )
    is_redacted = F.col("probability") >= F.col("threshold")
    cost = F.count_if(is_redacted & ~F.col("label")) + false_negative_cost * F.count_if(
        ~is_redacted & F.col("label")
    )
    best_thresholds = (
        holdout.select(
            "kind", "label", trees.probability(F.col("features")).alias("probability")
        )
        .select("*", threshold)
        .groupBy("kind", "threshold")
        .agg(cost.alias("cost"))
        .groupBy("kind")
        .agg(
            F.min(F.struct("cost", F.abs(F.col("threshold") - 0.5), "threshold"))[
                "threshold"
            ]
        )
    )
    return dict.fromkeys(KINDS, 0.5) | dict(best_thresholds.collect())


def train_detector(
    examples: DataFrame, max_candidates: int = 20_000, false_negative_cost: float = 2.0
) -> PIIDetector:
    """Train a detector on rows of ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``).

    A candidate is labelled positive if it exactly matches a ground-truth span. The trees are fitted on at most
    ``max_candidates`` candidates from 75% of the texts. Thresholds are calibrated on the remaining 25%, where a false
    negative costs ``false_negative_cost`` times as much as a false positive. Raises ``ValueError`` if the examples
    yield no training candidates.
    """
    candidate = F.col("candidate")
    span_fields = [candidate[field].alias(field) for field in ("kind", "start", "end")]
    is_match = F.exists(
        "spans",
        lambda span: F.struct(span["kind"], span["start"], span["end"])
        == F.struct(*span_fields),
    )
    labelled = materialize_as_parquet(
        examples.select("text", "spans", F.xxhash64("text").alias("lot"))
        .withColumn("candidate", F.explode(find_candidate_spans(F.col("text"))))
        .filter(~candidate["base"])
        .select(
            "lot",
            *span_fields,
            features(candidate).alias("features"),
            F.coalesce(is_match, F.lit(False)).alias("label"),
        )
    )
    is_holdout = F.col("lot") % 4 == 0
    sample = (
        labelled.filter(~is_holdout)
        .orderBy("lot", "start", "end", "kind")
        .limit(max_candidates)
        .collect()
    )
    if not sample:
        raise ValueError("The examples hold no candidate spans to learn from.")
    trees = fit_boosted_trees(
        np.array([row.features for row in sample]),
        np.array([row.label for row in sample]),
    )
    return PIIDetector(
        trees,
        _calibrate_thresholds(labelled.filter(is_holdout), trees, false_negative_cost),
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(spans["end"], F.greatest)


def detect_pii_spans(text: Column, detector: PIIDetector) -> Column:
    """Return the spans to redact, sorted by position, with ``kind``, ``start``, ``end``, ``base`` and ``probability``.

    All valid base spans are included. A span predicted by the model is dropped if another span contains it.
    """
    thresholds = nested_literal(dict(detector.thresholds), "map<string, double>")

    def score_candidate(candidate: Column) -> Column:
        model_probability = detector.trees.probability(features(candidate))
        probability = F.when(
            candidate["base"], is_valid_base_match(candidate).cast("double")
        ).otherwise(model_probability)
        fields = (
            candidate[field].alias(field) for field in ("kind", "start", "end", "base")
        )
        return F.struct(*fields, probability.alias("probability"))

    def meets_threshold(span: Column) -> Column:
        return span["probability"] >= F.when(span["base"], 1.0).otherwise(
            thresholds[span["kind"]]
        )

    def add_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"],
            -span["end"],
            ~span["base"],
            -span["probability"],
            span.alias("span"),
        )

    def drop_contained_spans(spans: Column) -> Column:
        def filter_by_max_end(max_ends: Column) -> Column:
            return F.filter(
                spans, lambda span, i: span["base"] | (span["end"] > max_ends[i])
            )

        return evaluate_once(_running_max_end(spans), filter_by_max_end)

    accepted_spans = F.filter(
        F.transform(find_candidate_spans(text), score_candidate), meets_threshold
    )
    return evaluate_once(
        F.sort_array(F.transform(accepted_spans, add_sort_key))["span"],
        drop_contained_spans,
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as ``[EMAIL]``. Spans may overlap but must be sorted."""

    def build_redacted_text(
        bound_spans: Column, utf32_text: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Prepend a byte order mark so the decoder does not strip one that belongs to the text itself.
            slice_bytes = F.substring(
                utf32_text, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
            )
            return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), slice_bytes), "UTF-32")

        def redact_through_span(span: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["end"] > max_ends[i],
                F.concat(slice_text(max_ends[i], span["start"]), placeholder),
            )

        return F.concat(
            F.array_join(F.transform(bound_spans, redact_through_span), ""),
            slice_text(F.element_at(max_ends, -1), F.length(text)),
        )

    def apply_redactions(bound_spans: Column) -> Column:
        # UTF-32 uses four bytes per code point, so slicing does not need to scan from the start of the text.
        inputs = F.struct(
            F.encode(text, "UTF-32").alias("wide"),
            _running_max_end(bound_spans).alias("reach"),
        )
        redacted_text = evaluate_once(
            inputs,
            lambda bound: build_redacted_text(
                bound_spans, bound["wide"], bound["reach"]
            ),
        )
        return F.when(F.size(bound_spans) > 0, redacted_text).otherwise(text)

    return evaluate_once(spans, apply_redactions)


def find_pii(docs: DataFrame, detector: PIIDetector) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``. Offsets are in code points, and end offsets are exclusive.

    Null or empty texts have no spans, and long texts are not truncated. Duplicate rows and null ids get no special
    handling. Other columns are ignored, and empty input returns no rows.
    """
    return docs.select(
        "doc_id", detect_pii_spans(F.col("text"), detector).alias("spans")
    )


def redact_pii(docs: DataFrame, detector: PIIDetector) -> DataFrame:
    """Redact PII in the ``text`` column. Null texts stay null, and all other columns are unchanged."""
    return docs.withColumn(
        "text", redact_spans(F.col("text"), detect_pii_spans(F.col("text"), detector))
    )

"""Quality filters that reject text whose compression ratio is too low or too high for its length.

The compression ratio of prose of a given length falls within a known range. Repetitive and templated text falls below
it, and noise such as encoded binary falls above it. Rows are evaluated independently in one pass, with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.corpus import doc_id
from skyledger.llm.tasks import chunk_ranges, release_memory, to_utf8_bytes
from skyledger.llm.words import WordIndex, mark_duplicates_in_group
from skyledger.session import add_package_to_worker_path

_REPORT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, reason string, ratio double, n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long"
)
_SYMBOLS = b"#*$%&|<>"
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_FRAME_OVERHEAD_BYTES = 9


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. ``bands`` lists (bytes, min ratio, max ratio), interpolated over log length.

    The default bands are calibrated for zstandard level 3. They allow for prose in scripts of one to three bytes per
    character; a single-script corpus can use narrower bands. A text is also rejected if more than
    ``max_odd_chunk_share`` of its chunks fall outside the band for ``chunk_bytes``.
    """

    bands: tuple[tuple[int, float, float], ...] = (
        (64, 0.40, 1.00),
        (256, 0.34, 1.00),
        (1_024, 0.30, 0.75),
        (4_096, 0.25, 0.70),
        (65_536, 0.18, 0.62),
        (1_048_576, 0.14, 0.58),
    )
    level: int = 3
    chunk_bytes: int = 1_024
    max_odd_chunk_share: float = 0.2
    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20

    def limits(self, size: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum accepted compression ratios for texts of ``size`` bytes."""
        band_sizes, min_ratios, max_ratios = zip(*self.bands)
        log_size = np.log(np.maximum(size, 1))
        knots = np.log(band_sizes)
        return np.interp(log_size, knots, min_ratios), np.interp(
            log_size, knots, max_ratios
        )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_word_metrics(
    texts: list[bytes], rules: QualityRules
) -> dict[str, np.ndarray]:
    words = WordIndex(texts)
    starts = words.window_starts(rules.repeat_window)
    is_duplicate = mark_duplicates_in_group(
        words.owners[starts], words.rolling_hashes(starts, rules.repeat_window)
    )
    n_repeat_words = words.per_text(
        words.covered(starts[is_duplicate], rules.repeat_window)
    )
    exceeds_repeat_limit = (
        100 * n_repeat_words > rules.max_repeat_percent * words.counts
    )
    return {
        "n_words": words.counts,
        "word_chars": np.array(
            [
                len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES))
                for text in texts
            ]
        ),
        "n_symbols": np.array(
            [len(text) - len(text.translate(None, _SYMBOLS)) for text in texts]
        ),
        "n_dup_lines": np.array([_count_duplicate_lines(text) for text in texts]),
        "n_repeat_words": n_repeat_words,
        "base_failed": (words.counts < rules.min_words) | exceeds_repeat_limit,
    }


def _compute_compression_metrics(
    texts: list[bytes], rules: QualityRules
) -> dict[str, np.ndarray]:
    compressor = zstandard.ZstdCompressor(rules.level, write_content_size=False)
    chunk_size = rules.chunk_bytes
    min_ratio, max_ratio = map(float, rules.limits(chunk_size))

    def compute_ratio(content: bytes) -> float:
        return (
            min(
                (len(compressor.compress(content)) - _FRAME_OVERHEAD_BYTES)
                / len(content),
                1.0,
            )
            if content
            else 1.0
        )

    def compute_chunk_ratios(text: bytes) -> list[float]:
        """Return each chunk's compression ratio. Chunks are fixed-size, so the last may overlap the previous one."""
        last = len(text) - chunk_size
        return [
            compute_ratio(text[i : i + chunk_size])
            for i in (*range(0, last, chunk_size), last)
            if last >= 0
        ]

    chunk_ratios = [compute_chunk_ratios(text) for text in texts]
    return {
        "ratio": np.array([compute_ratio(text) for text in texts]),
        "n_chunks": np.array([len(ratios) for ratios in chunk_ratios]),
        "n_repetitive_chunks": np.array(
            [sum(ratio < min_ratio for ratio in ratios) for ratios in chunk_ratios]
        ),
        "n_incompressible_chunks": np.array(
            [sum(ratio > max_ratio for ratio in ratios) for ratios in chunk_ratios]
        ),
    }


def _evaluate_texts(texts: list[bytes], rules: QualityRules) -> pa.StructArray:
    word_metrics = _compute_word_metrics(texts, rules)
    compression_metrics = _compute_compression_metrics(texts, rules)
    min_ratios, max_ratios = rules.limits(np.array([len(text) for text in texts]))
    n_outlier_chunks = (
        compression_metrics["n_repetitive_chunks"]
        + compression_metrics["n_incompressible_chunks"]
    )
    violations = {
        "too_few_words": word_metrics["n_words"] < rules.min_words,
        "repetitive": compression_metrics["ratio"] < min_ratios,
        "incompressible": compression_metrics["ratio"] > max_ratios,
        "odd_chunks": n_outlier_chunks
        > rules.max_odd_chunk_share * compression_metrics["n_chunks"],
        "repeated_words": word_metrics["base_failed"],
    }
    reason = np.select(list(violations.values()), list(violations), "")
    report = {
        **word_metrics,
        "kept": reason == "",
        "reason": pa.array(reason, mask=reason == ""),
        **compression_metrics,
    }
    return pa.record_batch(report).to_struct_array()


def _build_report_column(docs: DataFrame, rules: QualityRules) -> Column:
    add_package_to_worker_path(docs.sparkSession)

    @F.arrow_udf(_REPORT_SCHEMA)
    def evaluate_quality(texts: pa.Array) -> pa.Array:
        reports = pa.concat_arrays(
            [
                _evaluate_texts(texts[rows].to_pylist(), rules)
                for rows in chunk_ranges(texts)
            ]
        )
        release_memory()
        return reports

    return evaluate_quality(to_utf8_bytes())


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, word and compression metrics, ``kept`` flag and first rejection ``reason``.

    ``base_failed`` flags texts with too few words, or too many words in repeated n-grams. Null or empty texts have no
    words and are rejected. Long texts are not truncated. Duplicate rows and null ids are evaluated like any other row,
    extra columns are ignored, and empty input returns no rows.
    """
    return docs.select(
        doc_id(), _build_report_column(docs, rules).alias("report")
    ).select("doc_id", "report.*")


def filter_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_documents``, preserving all input columns regardless of their names."""
    return docs.filter(_build_report_column(docs, rules)["kept"])

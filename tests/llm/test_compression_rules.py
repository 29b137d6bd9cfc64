"""Tests for quality rules: word metrics against a Python reference, and compression thresholds on known text types."""

import base64
import random
from collections import Counter

from skyledger.llm.compression_rules import (
    QualityRules,
    filter_documents,
    evaluate_documents,
)
from skyledger.llm.corpus import read_table
from skyledger.llm.queries import quality_rule_results
from tests.llm.corpora import (
    collect_row_counts,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    table,
    split_words,
)

COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_edge_case_metrics_match_python_reference(spark):
    phrase = "a b c d e"
    rows = make_edge_case_rows() + [(20, "x\n\nx\n \nx\r\n \nx"), (21, "a " * 6)]
    rows += [(size, f"{phrase} {generate_text(1, size)} {phrase}") for size in (39, 40)]
    assert collect_row_counts(
        evaluate_documents(table(spark, rows)), *COLUMNS
    ) == Counter(expected_metrics(*row) for row in rows)


def test_sample_metrics_match_reference_and_good_documents_pass_compression_rules(
    spark, sample_dir, sample_rows
):
    results = quality_rule_results(spark, sample_dir)
    assert collect_row_counts(results, *COLUMNS) == Counter(
        expected_metrics(*row) for row in sample_rows
    )
    high_quality = results.join(
        read_table(spark, sample_dir, "labels").filter("quality = 1"), "doc_id"
    )
    assert high_quality.filter("kept = base_failed").isEmpty()


def test_compression_rules_reject_documents_missed_by_word_rules(spark):
    noise = " ".join(
        base64.b85encode(random.Random(seed).randbytes(40)).decode()
        for seed in range(80)
    )
    template = " ".join(
        f"customer_reference_number_{i} unavailable" for i in range(150)
    )
    rows = [
        (1, generate_text(1, 12)),
        (2, generate_text(2, 5_000)),
        (3, template),
        (4, noise),
        (5, f"{generate_text(5, 1_500)} {template}"),
    ]
    docs = table(spark, rows)
    reasons = {1: None, 2: None, 3: "repetitive", 4: "incompressible", 5: "odd_chunks"}
    assert (
        dict(
            evaluate_documents(docs)
            .filter("NOT base_failed")
            .select("doc_id", "reason")
            .collect()
        )
        == reasons
    )
    filtered = filter_documents(docs)
    assert filtered.columns == docs.columns and collect_row_counts(
        filtered, "doc_id", "text"
    ) == Counter(rows[:2])


def test_compression_thresholds_decrease_with_length():
    short_limits = QualityRules().limits(300)
    long_limits = QualityRules().limits(30_000)
    assert short_limits[0] > long_limits[0] and short_limits[1] > long_limits[1]


def test_filter_avoids_shuffle_and_handles_empty_input(spark, sample_dir):
    assert "Exchange" not in get_physical_plan(
        filter_documents(read_table(spark, sample_dir, "documents"))
    )
    assert (
        get_physical_plan(quality_rule_results(spark, sample_dir)).count("judge(") == 1
    )
    assert filter_documents(table(spark, [])).isEmpty()

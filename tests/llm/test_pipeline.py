"""End-to-end tests for the corpus pipeline, from documents to packed sequences."""

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from skyledger.llm.tokens import ID_TYPE
from skyledger.session import materialize_as_parquet
from tests.llm.corpora import (
    collect_row_counts,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    table,
    token_ids,
)


def documents(spark, rows):
    lang = F.when(F.col("doc_id") >= 200, "de").when(F.col("doc_id") >= 100, "en")
    columns = {
        "lang": lang,
        "source": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("long"),
    }
    return table(spark, rows).withColumns(columns)


def test_each_stage_transforms_previous_stage_output(spark, vocabulary):
    # The email address is synthetic.
    rows = make_edge_case_rows() + [
        (30, "spam " * 500),
        (31, apply_random_edits(generate_text(10), 1, 1)),
        (32, f"{generate_text(32)} jo@example.com"),
    ]
    rows += [(100 + i, generate_text(100 + i)) for i in range(40)] + [
        (200 + i, generate_text(i, 400, "de")) for i in range(20)
    ]
    docs, results = documents(spark, rows), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize_as_parquet(stage(spark, docs, ""))
    filtered, deduplicated, redacted, mixed, sequences = results.values()
    assert all(
        result.dtypes == documents(spark, []).dtypes
        for result in (filtered, deduplicated, redacted, mixed)
    )

    assert Counter((doc_id,) for doc_id, _ in rows) - collect_row_counts(
        filtered, "doc_id"
    ) >= Counter([(1,), (2,), (4,), (30,), (None,)])
    assert collect_row_counts(filtered, "doc_id") - collect_row_counts(
        deduplicated, "doc_id"
    ) == Counter([(10,), (31,), (2**62,)])
    changed = collect_row_counts(
        redacted, "doc_id", "text", "n_chars"
    ) - collect_row_counts(deduplicated, "doc_id", "text", "n_chars")
    assert (
        changed == {(32, f"{generate_text(32)} [EMAIL]", len(generate_text(32)) + 8): 1}
        and redacted.count() == deduplicated.count()
    )
    copies = collect_row_counts(mixed, "doc_id")
    assert (
        all(copies[(200 + i,)] >= 2 for i in range(20))
        and sum(copies[(100 + i,)] for i in range(40)) < 40
    )

    actual_checksums = defaultdict(int)
    expected_checksums = defaultdict(int)
    for sequence in sequences.collect():
        chunks = np.split(
            np.frombuffer(sequence.ids, ID_TYPE), np.cumsum(sequence.lengths)
        )
        for doc_id, chunk in zip(sequence.doc_ids, chunks):
            actual_checksums[doc_id] += int(chunk.sum())
    for row in mixed.collect():
        expected_checksums[row.doc_id] += sum(token_ids(row.text, vocabulary))
    assert actual_checksums == expected_checksums


def test_empty_corpus_yields_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

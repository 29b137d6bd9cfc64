"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``. Its output is written as Parquet to the shared checkpoint directory and
read back as the next stage's ``docs``, so losing an executor recomputes at most part of one stage. All stages but
the last preserve their input columns, including extra ones, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.compression_rules import filter_documents
from skyledger.llm.corpus import read_table
from skyledger.llm.mixing import sample_mixture
from skyledger.llm.near_duplicates import drop_near_duplicates
from skyledger.llm.packing import assemble_sequences, pack_documents
from skyledger.llm.personal_data import redact_pii, train_detector
from skyledger.llm.planted_spans import generate_synthetic_examples
from skyledger.llm.queries import fit_language_rates
from skyledger.llm.tokens import Vocabulary
from skyledger.session import build_session, materialize_as_parquet


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, repetitive or incompressible. Rows are evaluated independently."""
    return filter_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, from each group of exact or near duplicates.

    Near duplicates share at least 80% of their five-word shingles. Rows with a null id match only identical rows.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with their entity type and recompute ``n_chars``. Preserves all rows and nulls."""
    redacted = redact_pii(docs, train_detector(generate_synthetic_examples(docs)))
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows so each language has its target share of words. Duplicate rows are sampled identically.

    The language is predicted from the text, so rows with a null or incorrect ``lang`` are sampled like any other.
    """
    return sample_mixture(docs, fit_language_rates(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into padded 2,048-token sequences, one per row. Null text yields only the EOS token."""
    return assemble_sequences(pack_documents(docs, Vocabulary.named()))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", deduplicate),
    ("pii", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--input", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the sequences, as Parquet"
    )
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""Queries that run each operator on a full input table and summarize its output per row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.compression_rules import evaluate_documents
from skyledger.llm.corpus import in_first_fold, read_table
from skyledger.llm.language_model import score_documents, train_language_model
from skyledger.llm.mixing import fit_sampling_rates, train_domain_model
from skyledger.llm.near_duplicates import find_near_duplicates
from skyledger.llm.packing import pack_documents
from skyledger.llm.personal_data import find_pii, train_detector
from skyledger.llm.planted_spans import generate_synthetic_examples
from skyledger.llm.quality_classifier import score_quality, train_quality_model
from skyledger.llm.repeated_passages import remove_repeated_passages
from skyledger.llm.span_candidates import BASE_KINDS, KINDS
from skyledger.llm.threshold_search import quantize, top_inner_products
from skyledger.llm.token_files import read_token_files, write_token_files
from skyledger.llm.tokens import Vocabulary
from skyledger.session import materialize_as_parquet, create_scratch_path

LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment after packing into 2,048-token sequences."""
    return pack_documents(
        read_table(spark, data_dir, "documents"), Vocabulary.named()
    ).drop("ids")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to seekable token files, then read back each document's offset, token count and checksum."""
    output_dir = create_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, Vocabulary.named()
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 85% Jaccard similarity over five-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"), percent=85)


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and compression metrics, and whether it passes the quality rules."""
    return evaluate_documents(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained on an 80% split of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_first_fold(5)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    scores = score_quality(docs, train_quality_model(docs, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that passage deduplication removes per document, and a hash of the remaining words."""
    normalized_text = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    trimmed = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return trimmed.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, ordered by kind and then by start."""

    def with_sort_key(span: Column) -> Column:
        name = F.concat_ws(":", span["kind"], span["start"], span["end"]).alias("name")
        return F.struct(
            F.array_position(F.lit(list(KINDS)), span["kind"]),
            span["start"],
            span["end"],
            name,
        )

    return F.array_join(F.sort_array(F.transform(spans, with_sort_key))["name"], ",")


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's PII: counts and a hash of the strict pattern matches, and a list of all spans."""
    docs = read_table(spark, data_dir, "documents")
    detections = find_pii(docs, train_detector(generate_synthetic_examples(docs)))
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(_format_spans(base_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        digest,
        _format_spans(F.col("spans")).alias("spans"),
    )


def fit_language_rates(docs: DataFrame) -> DataFrame:
    """Fit sampling rates that match ``LANGUAGE_WEIGHTS``, using a classifier trained on the rows with a ``lang``."""
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    return fit_sampling_rates(
        docs, train_domain_model(docs, labels, list(LANGUAGE_WEIGHTS)), LANGUAGE_WEIGHTS
    )


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posteriors, sampling rate and number of copies in the mixture."""
    return fit_language_rates(read_table(spark, data_dir, "documents")).drop("key")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other embeddings by inner product for each embedding whose id is divisible by 50."""
    vectors = materialize_as_parquet(
        quantize(read_table(spark, data_dir, "embeddings"))
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a language model trained on a 90% split of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_first_fold(10)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )

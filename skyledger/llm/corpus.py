"""DataFrame helpers shared by several operators."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.folders import literal_path

MAX_BROADCAST_ROWS = 200_000


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of ``<table>.parquet`` from an input directory."""
    return spark.read.parquet(f"{literal_path(data_dir)}/{table}.parquet")


def doc_id() -> Column:
    """Return the document id cast to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def row_key() -> Column:
    """Return a non-null 128-bit join key shared only by rows with the same id and text."""
    digest = F.xxhash64(F.isnull("doc_id"), F.coalesce("text", F.lit("")))
    return F.struct(
        F.coalesce(doc_id(), F.lit(0)).alias("id"), digest.alias("digest")
    ).alias("key")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Add a join ``key`` and nest the original columns in a ``row`` struct to avoid name collisions."""
    return docs.select(row_key(), F.struct("*").alias("row"))


def in_first_fold(n_folds: int) -> Column:
    """Check whether the CRC-32 of the id string is divisible by ``n_folds``. Null ids belong to the first fold."""
    return F.coalesce(F.crc32(doc_id().cast("string")) % n_folds == 0, F.lit(True))


def join_narrow_table(
    df: DataFrame, narrow_df: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a wide DataFrame to a materialized table with a few fixed-width columns.

    The narrow table is counted first and broadcast if it has at most ``MAX_BROADCAST_ROWS`` rows, to avoid shuffling
    the wide rows. Otherwise both sides are shuffled, and adaptive query execution handles any skewed keys.
    """
    return df.join(
        (
            F.broadcast(narrow_df)
            if narrow_df.count() <= MAX_BROADCAST_ROWS
            else narrow_df
        ),
        key,
        how,
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample up to ``max_documents`` documents by id hash and return their ``doc_id``, ``label`` and ``text``.

    ``labels`` has ``doc_id`` and ``label`` columns. Null labels and ids with conflicting labels are ignored.
    If an id has multiple texts, the lexicographically smallest is used.
    """
    sampled_labels = (
        labels.select(doc_id(), "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .join(docs.select(doc_id()).distinct(), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    texts = docs.select(doc_id(), F.coalesce("text", F.lit("")).alias("text"))
    return (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )


def nested_literal(value: list | dict, sql_type: str) -> Column:
    """Encode a nested Python value as one literal to keep query plans small; ``lit`` would add a node per element."""
    return F.from_json(F.lit(json.dumps(value)), sql_type)

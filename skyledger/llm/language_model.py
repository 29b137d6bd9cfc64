"""Score documents with a log-bilinear language model trained on the corpus itself.

Texts are tokenized into ASCII-lowercased words followed by an end-of-sequence (EOS) token. The network predicts a
*symbol*: either one of the most frequent tokens or a catch-all class. That class's probability is split among its
tokens by smoothed count, with one extra share for unseen words, so probabilities sum to one for any vocabulary size.

The vocabulary table grows with the corpus, so only a bounded set of frequent tokens is broadcast.
The remaining tokens are looked up with a join; they are rare, so the join keys are not skewed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.corpus import doc_id
from skyledger.llm.log_bilinear import LogBilinear, NormalisedModel, Trainer
from skyledger.llm.tasks import (
    Batches,
    to_list_array,
    map_batches,
    iter_text_chunks,
    to_utf8_bytes,
)
from skyledger.llm.words import WordIndex, concat_ranges
from skyledger.session import materialize_as_parquet

SMOOTHING = 0.1

# Tokens are 64-bit word hashes. This one marks the end of a text and also pads the context before its start.
_EOS_TOKEN = 0
_TOKENS_PER_CHUNK = 2**22
_PARTIAL_SCORES_SCHEMA = "doc_id long, n_tokens long, n_frequent long, log_counts double, gain double, rare array<long>"


def _tokenize(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated tokens of all texts and the token count of each text."""
    words = WordIndex([text.lower() for text in texts])
    return (
        np.insert(words.hashes.view(np.int64), words.first + words.counts, _EOS_TOKEN),
        words.counts + 1,
    )


@dataclass(frozen=True)
class FrequentTokens:
    """Frequent ``tokens`` and their ``counts``: EOS, then by descending count. The first ``named`` are symbols."""

    tokens: pd.Index
    counts: np.ndarray
    named: int

    def examples(self, indices: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Build a symbol trigram ending at each token, given the tokens' ``indices`` in ``tokens`` (-1 if absent)."""
        symbols = np.where((indices >= 0) & (indices < self.named), indices, self.named)
        pos = concat_ranges(lengths)
        return np.column_stack(
            [np.where(pos >= lag, np.roll(symbols, lag), 0) for lag in (2, 1, 0)]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the materialized ``vocabulary`` (``token``, ``count``), its totals, and the network."""

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    frequent: Broadcast[FrequentTokens]
    network: Broadcast[NormalisedModel]


def _smoothed_total(n_tokens: int, n_distinct: int) -> float:
    return n_tokens + SMOOTHING * (n_distinct + 1)


def _iter_token_chunks(batches: Batches) -> Iterator[np.ndarray]:
    buffer: list[np.ndarray] = []
    for _, texts in iter_text_chunks(batches):
        buffer.append(_tokenize(texts)[0])
        if sum(map(len, buffer)) >= _TOKENS_PER_CHUNK:
            buffer, chunk = [], np.concatenate(buffer)
            yield chunk
    if buffer:
        yield np.concatenate(buffer)


def _count(batches: Batches) -> Batches:
    for chunk in _iter_token_chunks(batches):
        yield pa.record_batch(
            list(np.unique(chunk, return_counts=True)), ["token", "count"]
        )


def _collect_frequent_tokens(
    vocabulary: DataFrame, min_count: int, symbols: int
) -> FrequentTokens:
    table = vocabulary.where(
        (F.col("count") >= min_count) | (F.col("token") == _EOS_TOKEN)
    ).toArrow()
    tokens = table["token"].to_numpy()
    counts = table["count"].to_numpy()
    order = np.lexsort((tokens, -counts, tokens != _EOS_TOKEN))
    return FrequentTokens(
        pd.Index(tokens[order]), counts[order], min(len(order), symbols - 1)
    )


def _train_partition(
    batches: Batches, frequent: Broadcast[FrequentTokens], start: LogBilinear
) -> Batches:
    trainer = Trainer(start, seed=TaskContext.get().partitionId())
    top_tokens = frequent.value
    for _, texts in iter_text_chunks(batches):
        tokens, lengths = _tokenize(texts)
        trainer.learn(
            top_tokens.examples(top_tokens.tokens.get_indexer(tokens), lengths)
        )
    if trainer.examples_seen:
        yield pa.record_batch(
            {
                "examples": [trainer.examples_seen],
                "parameters": [trainer.model.parameters],
            }
        )


def _train_and_average(
    texts: DataFrame, frequent: Broadcast[FrequentTokens], start: LogBilinear
) -> LogBilinear:
    """Train one model replica per partition and average the parameters, weighted by example count."""
    train_fn = partial(_train_partition, frequent=frequent, start=start)
    averaged = (
        map_batches(texts, train_fn, "examples long, parameters array<float>")
        .select("examples", F.posexplode("parameters").alias("index", "value"))
        .groupBy("index")
        .agg(
            (F.sum(F.col("value") * F.col("examples")) / F.sum("examples")).alias(
                "value"
            )
        )
        .toArrow()
        .sort_by("index")
    )
    return (
        LogBilinear(start.unigram, start.dimensions, averaged["value"].to_numpy())
        if len(averaged)
        else start
    )


def train_language_model(
    docs: DataFrame,
    symbols: int = 2048,
    dimensions: int = 16,
    stages: int = 3,
    max_frequent: int = 2**22,
) -> LanguageModel:
    """Count all tokens in ``docs`` and train the network for one epoch.

    Documents are split into ``stages`` by id hash, and the per-partition replicas are averaged after each stage. A
    token is frequent if its relative frequency exceeds ``1 / max_frequent``, so fewer than ``max_frequent`` qualify.
    The network depends slightly on how the input is partitioned; the counts do not.

    A null text is treated as empty, which is a single EOS token. Duplicate rows and null ids are included. Empty input
    produces a model with an empty vocabulary that assigns probability 1 to every text.
    """
    sc = docs.sparkSession.sparkContext
    partial_counts = map_batches(
        docs.select(to_utf8_bytes()), _count, "token long, count long"
    )
    vocabulary = materialize_as_parquet(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    n_tokens, n_distinct = vocabulary.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    top_tokens = _collect_frequent_tokens(
        vocabulary, max(n_tokens // max_frequent + 1, 2), symbols
    )

    probs = (top_tokens.counts[: top_tokens.named] + SMOOTHING) / _smoothed_total(
        n_tokens, n_distinct
    )
    network = LogBilinear(np.append(probs, 1 - probs.sum()), dimensions)
    frequent = sc.broadcast(top_tokens)
    for stage in range(stages):
        texts = docs.where(F.pmod(F.xxhash64(doc_id()), F.lit(stages)) == stage).select(
            to_utf8_bytes()
        )
        network = _train_and_average(texts, frequent, network)
    return LanguageModel(
        vocabulary,
        n_tokens,
        n_distinct,
        frequent,
        sc.broadcast(NormalisedModel.of(network)),
    )


def _score(
    batches: Batches,
    frequent: Broadcast[FrequentTokens],
    network: Broadcast[NormalisedModel],
) -> Batches:
    """Yield each text's summed frequent-token log counts, log probability gain over unigrams, and rare tokens."""
    top_tokens = frequent.value
    normalised = network.value
    log_counts = np.append(np.log10(top_tokens.counts + SMOOTHING), 0)
    log_unigram = np.log(normalised.model.unigram)
    for rows, texts in iter_text_chunks(batches):
        tokens, lengths = _tokenize(texts)
        indices = top_tokens.tokens.get_indexer(tokens)
        starts = np.cumsum(lengths) - lengths
        examples = top_tokens.examples(indices, lengths)
        gains = (
            normalised.log_probabilities(examples) - log_unigram[examples[:, 2]]
        ) / np.log(10)
        n_frequent = np.add.reduceat(indices >= 0, starts, dtype=np.int64)
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "n_tokens": lengths,
                "n_frequent": n_frequent,
                "log_counts": np.add.reduceat(log_counts[indices], starts),
                "gain": np.add.reduceat(gains, starts),
                "rare": to_list_array(tokens[indices < 0], lengths - n_frequent),
            }
        )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` (seen in training) and two base-10 log probabilities.

    ``base_score`` uses only the smoothed unigram counts, and ``score`` uses the full model. Texts are not truncated,
    and a null or empty text is scored as a single EOS token. Duplicate rows and null ids are scored like any other
    row, extra columns are ignored, and empty input returns no rows.
    """
    score_fn = partial(_score, frequent=model.frequent, network=model.network)
    scored = map_batches(
        docs.select(doc_id(), to_utf8_bytes()), score_fn, _PARTIAL_SCORES_SCHEMA
    )
    partial_scores = materialize_as_parquet(
        scored.withColumn("row", F.monotonically_increasing_id())
    )
    rare_token_stats = (
        partial_scores.select("row", F.explode("rare").alias("token"))
        .join(model.vocabulary, "token")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + SMOOTHING)).alias("rare_log_counts"),
        )
    )
    n_known = F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))
    base = (
        F.col("log_counts")
        + F.coalesce("rare_log_counts", F.lit(0.0))
        + (F.col("n_tokens") - n_known) * float(np.log10(SMOOTHING))
        - F.col("n_tokens")
        * float(np.log10(_smoothed_total(model.train_tokens, model.distinct_tokens)))
    )
    return partial_scores.join(rare_token_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        n_known.alias("n_known"),
        base.alias("base_score"),
        (base + F.col("gain")).alias("score"),
    )

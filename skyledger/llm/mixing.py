"""Resample a corpus to match target domain weights, using soft domain assignments.

A naive Bayes classifier gives each document a posterior over the domains. Projected gradient descent then finds a
non-negative sampling rate per document so that each domain's expected token count matches its target. Documents are
processed entirely with the DataFrame API, and sources and domains are only aggregated through partial sums, so a
dominant one causes no skew. Tokens are words.
"""

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import evaluate_once
from skyledger.llm.corpus import (
    nested_literal,
    doc_id,
    join_narrow_table,
    to_keyed_rows,
    sample_labelled_documents,
    row_key,
)
from skyledger.session import materialize_as_parquet

WORD_BUCKETS = 2**15

# Interpolation weight of a word's overall frequency when smoothing its per-domain likelihood.
_SMOOTHING = 0.1

# Maximum deviation from a domain's target, as a fraction of the mixture's total tokens.
_TARGET_TOLERANCE = 1e-3


@dataclass(frozen=True)
class DomainModel:
    """A naive Bayes model: ``domains`` and per-domain log likelihoods for up to ``WORD_BUCKETS`` word hash buckets."""

    domains: tuple[str, ...]
    likelihoods: DataFrame


def _words() -> Column:
    return F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0)


def _word_bucket() -> Column:
    return F.when(F.isnotnull("word"), F.pmod(F.hash("word"), F.lit(WORD_BUCKETS)))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _softmax(logits: Column) -> Column:
    exp_logits = F.transform(logits, lambda logit: F.exp(logit - F.array_max(logits)))
    return evaluate_once(
        exp_logits,
        lambda values: F.transform(values, lambda value: value / _sum(values)),
    )


def train_domain_model(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    max_documents: int = 4_000,
) -> DomainModel:
    """Fit per-domain word likelihoods on up to ``max_documents`` documents in ``labels`` (``doc_id``, ``label``).

    Null labels, conflicting labels and labels outside ``domains`` are ignored. Domains with no labelled words
    are excluded from the model.
    """
    sample = sample_labelled_documents(
        docs, labels.filter(F.col("label").isin(list(domains))), max_documents
    )
    words = sample.select("label", F.explode(_words()).alias("word"))
    counts = materialize_as_parquet(
        words.groupBy("label", _word_bucket().alias("bucket")).count()
    )
    totals = dict(counts.groupBy("label").agg(F.sum("count")).collect())
    observed_domains = tuple(domain for domain in domains if domain in totals)

    def compute_log_likelihood(domain: str) -> Column:
        domain_frequency = (
            F.sum(F.when(F.col("label") == domain, F.col("count")).otherwise(0))
            / totals[domain]
        )
        return F.log(
            (1 - _SMOOTHING) * domain_frequency
            + _SMOOTHING * F.sum("count") / sum(totals.values())
        )

    log_likelihoods = (
        F.array(*map(compute_log_likelihood, observed_domains))
        .cast("array<double>")
        .alias("likelihoods")
    )
    return DomainModel(observed_domains, counts.groupBy("bucket").agg(log_likelihoods))


def compute_domain_posteriors(
    docs: DataFrame, model: DomainModel, max_effective_words: int = 8
) -> DataFrame:
    """Return ``key``, ``doc_id``, ``n_rows``, ``n_tokens`` and ``posteriors`` for each distinct (id, text) pair.

    Every word contributes, but their total weight is capped at ``max_effective_words`` independent words. Without the
    cap, naive Bayes would be overconfident on every long text, even one split evenly between two domains.
    """
    domain_indices = range(len(model.domains))
    doc_stats = (
        docs.select(doc_id(), row_key(), "text")
        .select("doc_id", "key.*", F.posexplode_outer(_words()).alias("place", "word"))
        .join(F.broadcast(model.likelihoods), _word_bucket() == F.col("bucket"), "left")
        .groupBy("id", "digest")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("n_rows"),
            F.count("word").alias("words"),
            *(
                F.sum(F.coalesce(F.col("likelihoods")[i], F.lit(0.0))).alias(f"sum_{i}")
                for i in domain_indices
            ),
        )
        .withColumn("n_tokens", F.expr("words div n_rows"))
    )
    weight = F.least("n_tokens", F.lit(max_effective_words)) / F.greatest(
        "words", F.lit(1)
    )
    logits = F.array(*(F.col(f"sum_{i}") * weight for i in domain_indices)).cast(
        "array<double>"
    )
    key = F.struct("id", "digest").alias("key")
    return doc_stats.select(
        key,
        "doc_id",
        "n_rows",
        "n_tokens",
        evaluate_once(logits, _softmax).alias("posteriors"),
    )


def _rate(steps: list[list[float]], start: float, max_rate: float | None) -> Column:
    """Compute a document's sampling rate by replaying the gradient steps on its posteriors, to avoid storing rates."""

    def cap_rate(rate: Column) -> Column:
        return rate if max_rate is None else F.least(rate, F.lit(float(max_rate)))

    def apply_step(rate: Column, step: Column) -> Column:
        gradient = _sum(
            F.zip_with(
                "posteriors", step, lambda posterior, residual: posterior * residual
            )
        )
        return cap_rate(F.greatest(rate - gradient, F.lit(0.0)))

    return F.aggregate(
        nested_literal(steps, "array<array<double>>"),
        cap_rate(F.lit(float(start))),
        apply_step,
    )


def _expected_tokens(
    posteriors: DataFrame, rate: Column, n_domains: int
) -> list[float]:
    weighted = posteriors.select(
        "posteriors", (rate * F.col("n_rows") * F.col("n_tokens")).alias("tokens")
    )
    sums = (
        F.coalesce(F.sum(F.col("tokens") * F.col("posteriors")[i]), F.lit(0.0))
        for i in range(n_domains)
    )
    return weighted.agg(F.array(*sums)).first()[0]


def _warn_on_missed_targets(
    domains: Sequence[str], totals: list[float], targets: list[float], context: str
) -> None:
    if max(
        abs(total - target) for total, target in zip(totals, targets)
    ) > _TARGET_TOLERANCE * sum(targets):
        details = (
            f"{domain} {total:.0f} of {target:.0f}"
            for domain, total, target in zip(domains, totals, targets)
        )
        warnings.warn(
            f"The mixture misses its token targets {context}: {', '.join(details)}.",
            stacklevel=3,
        )


def fit_sampling_rates(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    epochs: float = 1.0,
    max_rate: float | None = None,
    tolerance: float = 1e-5,
    max_steps: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Fit each document's sampling ``rate`` and derive ``copies`` from it by hash-based stochastic rounding.

    Both columns are added to the output of ``compute_domain_posteriors``, with ``posteriors`` keyed by domain name.

    The token budget is ``epochs`` times the corpus's token count, split among the model's domains by ``weights``. The
    loss sums each domain's squared error divided by its token count in the corpus, and rate changes are weighted by
    token count, so a step size of 1 is stable. Each step runs one distributed aggregation. Rates are non-negative and
    have no upper bound unless ``max_rate`` is set. If that bound or the posteriors make the targets infeasible, the
    closest feasible totals are used. If a target is missed, for those reasons or because ``max_steps`` is reached, a
    warning lists each domain's achieved and target token counts.

    Null or empty texts have no tokens and uniform posteriors. Rows are deduplicated on id and text, including nulls,
    and weighted by ``n_rows``. If none of the model's domains has a weight, every rate is ``epochs``. Extra columns
    are ignored, and empty input returns no rows.
    """
    if min(weights.values(), default=0) < 0:
        raise ValueError("Weights must not be negative.")
    posteriors = materialize_as_parquet(compute_domain_posteriors(docs, model))
    shares = [weights.get(domain, 0) for domain in model.domains]
    domain_tokens = _expected_tokens(posteriors, F.lit(1.0), len(shares))
    budget, steps = epochs * sum(domain_tokens), []
    if budget and sum(shares):
        targets, totals = [budget * share / sum(shares) for share in shares], [
            epochs * n for n in domain_tokens
        ]
        for _ in range(max_steps):
            steps.append(
                [
                    (total - target) / max(n, 1)
                    for total, target, n in zip(totals, targets, domain_tokens)
                ]
            )
            prev_totals, totals = totals, _expected_tokens(
                posteriors, _rate(steps, epochs, max_rate), len(shares)
            )
            if (
                max(
                    abs(total - prev_total)
                    for total, prev_total in zip(totals, prev_totals)
                )
                <= tolerance * budget
            ):
                break
        _warn_on_missed_targets(
            model.domains,
            totals,
            targets,
            f"after {len(steps)} of {max_steps} steps with {max_rate=}",
        )
    uniform_draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 11) / 2**53
    posterior_map = F.map_from_arrays(
        nested_literal(list(model.domains), "array<string>"), "posteriors"
    )
    rates = posteriors.withColumn("rate", _rate(steps, epochs, max_rate))
    return rates.withColumns(
        {"posteriors": posterior_map, "copies": F.floor(F.col("rate") + uniform_draw)}
    )


def sample_mixture(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Emit each row ``copies`` times, per ``fit_sampling_rates``, preserving all columns regardless of their names."""
    sampled = join_narrow_table(
        to_keyed_rows(docs),
        rates.filter(F.col("copies") > 0).select("key", "copies"),
        "key",
    )
    return sampled.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )

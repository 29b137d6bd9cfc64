"""Tests for domain mixing: posteriors on held-out documents, and token totals compared with their targets."""

import re
from collections import Counter

import pytest

from skyledger.llm.corpus import read_table
from skyledger.llm.mixing import (
    compute_domain_posteriors,
    sample_mixture,
    fit_sampling_rates,
    train_domain_model,
)
from skyledger.llm.queries import LANGUAGE_WEIGHTS, fit_language_rates, mixture_rates
from tests.llm.corpora import (
    collect_row_counts,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    table,
)

LANGUAGES = ["en"] * 8 + ["de", "fr"]
MONOLINGUAL_DOCS = [
    (100 + seed, generate_text(100 + seed, 60, LANGUAGES[seed % 10]))
    for seed in range(300)
]
MIXED_LANGUAGE_DOCS = [
    (500 + seed, f"{generate_text(seed, 30, 'de')} {generate_text(seed, 30, 'fr')}")
    for seed in range(40)
]


def expected_tokens(rates) -> Counter:
    totals = Counter()
    for row in rates:
        totals.update(
            {
                domain: row.rate * row.n_rows * row.n_tokens * prob
                for domain, prob in row.posteriors.items()
            }
        )
    return totals


@pytest.fixture(scope="module")
def model(spark):
    labels = [(100 + seed, LANGUAGES[seed % 10]) for seed in range(200)] + [
        (300, None),
        (None, "de"),
        (301, "xx"),
    ]
    labels_df = spark.createDataFrame(labels, "doc_id long, label string")
    return train_domain_model(
        table(spark, MONOLINGUAL_DOCS),
        labels_df,
        ["en", "de", "fr", "es"],
        max_documents=150,
    )


def test_sample_mixture_meets_token_targets(spark, sample_dir):
    rates = (
        mixture_rates(spark, sample_dir)
        .join(read_table(spark, sample_dir, "documents"), "doc_id")
        .collect()
    )
    total_tokens = sum(row.n_tokens for row in rates)
    targets = {
        domain: weight * total_tokens for domain, weight in LANGUAGE_WEIGHTS.items()
    }
    assert expected_tokens(rates) == pytest.approx(targets, rel=1e-3)
    assert sum(
        max(row.posteriors, key=row.posteriors.get) == row.lang for row in rates
    ) > 0.95 * len(rates)
    assert sum(row.copies for row in rates) == pytest.approx(
        sum(row.rate for row in rates), rel=0.05
    )


def test_mixture_meets_targets_with_mixed_language_and_edge_case_rows(spark, model):
    rows = (
        MONOLINGUAL_DOCS
        + MIXED_LANGUAGE_DOCS
        + [row for row in make_edge_case_rows() if row[0] != 8]
    )
    docs = table(spark, rows)
    rates_df = fit_sampling_rates(
        docs, model, {"en": 1, "de": 2, "fr": 1, "es": 5}, epochs=0.5
    )
    rates = rates_df.collect()
    budget = sum(row.n_rows * row.n_tokens for row in rates) / 2
    assert model.domains == ("en", "de", "fr") and sum(
        row.n_rows for row in rates
    ) == len(rows)
    assert expected_tokens(rates) == pytest.approx(
        {"en": budget / 4, "de": budget / 2, "fr": budget / 4}, rel=2e-3
    )
    assert (
        sum(
            0.1 < row.posteriors["de"] < 0.9
            for row in rates
            if 500 <= (row.doc_id or 0) < 600
        )
        > 20
    )
    assert all(row.rate >= 0 and abs(row.copies - row.rate) < 1 for row in rates)

    mixture = sample_mixture(docs, rates_df)
    expected_counts = Counter()
    for row in rates:
        expected_counts[(row.doc_id,)] += row.n_rows * row.copies
    assert (
        mixture.columns == docs.columns
        and collect_row_counts(mixture, "doc_id") == expected_counts
    )
    assert not re.search(
        "Python|Arrow",
        get_physical_plan(mixture)
        + get_physical_plan(compute_domain_posteriors(docs, model)),
    )


def test_infeasible_target_yields_constrained_optimum(spark, model):
    rates = fit_sampling_rates(
        table(spark, MONOLINGUAL_DOCS + make_edge_case_rows()),
        model,
        {"de": 1},
        max_rate=3,
    ).collect()
    input_tokens = Counter()
    for row in rates:
        input_tokens.update(
            {
                domain: row.n_rows * row.n_tokens * prob
                for domain, prob in row.posteriors.items()
            }
        )
    totals = expected_tokens(rates)
    residuals = {
        domain: (totals[domain] - input_tokens.total() * (domain == "de"))
        / input_tokens[domain]
        for domain in input_tokens
    }
    assert {row.rate for row in rates if row.doc_id in range(108, 400, 10)} == {3}
    assert totals["de"] > 0.9 * totals.total()
    for row in rates:
        gradient = sum(
            prob * residuals[domain] for domain, prob in row.posteriors.items()
        )
        assert min(max(row.rate - gradient, 0), 3) == pytest.approx(row.rate, abs=0.01)


@pytest.mark.filterwarnings("error:The mixture misses")
def test_rare_languages_meet_token_targets(spark):
    languages = ["en"] * 294 + ["de", "fr"] * 3
    rows = [
        (seed, generate_text(seed, 60, lang), lang)
        for seed, lang in enumerate(languages)
    ]
    rates = fit_language_rates(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")
    ).collect()
    assert expected_tokens(rates) == pytest.approx(
        {"en": 9_000, "de": 4_500, "fr": 4_500}, rel=1e-3
    )
    assert min(row.copies for row in rates if row.doc_id >= 294) > 20


def test_warns_with_achieved_and_target_tokens_when_capped_by_max_rate(spark, model):
    with pytest.warns(UserWarning, match="max_rate=2") as caught:
        totals = expected_tokens(
            fit_sampling_rates(
                table(spark, MONOLINGUAL_DOCS), model, {"en": 1, "de": 1}, max_rate=2
            ).collect()
        )
    assert any(
        f"de {totals['de']:.0f} of 9000" in str(warning.message) for warning in caught
    )


def test_mixing_is_noop_without_domains_or_with_empty_input(spark, model):
    docs = table(spark, make_edge_case_rows())
    empty_docs = table(spark, [])
    empty_model = train_domain_model(
        docs, spark.createDataFrame([], "doc_id long, label string"), ["en"]
    )
    assert collect_row_counts(
        sample_mixture(docs, fit_sampling_rates(docs, empty_model, {"en": 1})),
        "doc_id",
        "text",
    ) == Counter(make_edge_case_rows())
    assert sample_mixture(
        empty_docs, fit_sampling_rates(empty_docs, model, {"en": 1})
    ).isEmpty()

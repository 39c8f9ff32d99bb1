"""Test domain posteriors and mixing rates against values recomputed from the output rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from hirestrata.llm import queries
from hirestrata.llm.domains import predict_domain_posteriors, fit_domain_classifier
from hirestrata.llm.mixing import sample_mixture, fit_mixture
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    get_physical_plan,
    table,
    with_conflicting_columns,
    split_words,
)

LABEL_SCHEMA = "doc_id long, domain string"
DOMAINS = ["code"] * 2 + ["news"] * 7 + ["verse"]
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (None, "news1 news2"),
    (-3, "code1 verse1"),
    (-4, "code2 news2"),
    (-4, "code2 news2"),
]
EDGE_CASE_ROWS += [(-4, "never seen"), (-5, "code2 news2"), (-6, "news1 " * 3000)]


def text(rng, domain):
    return " ".join(
        f"{rng.choice([domain, 'any'])}{rng.randrange(30)}"
        for _ in range(rng.randint(2, 60))
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    return [
        (doc_id, text(rng, DOMAINS[doc_id % 10])) for doc_id in range(2000)
    ] + EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def documents(spark, rows):
    return with_conflicting_columns(table(spark, rows))


@pytest.fixture(scope="module")
def classifier(spark, documents):
    labels = [(doc_id, DOMAINS[doc_id % 10]) for doc_id in range(1000)] + [
        (None, "x"),
        (5, None),
        (-1, "news"),
    ]
    return fit_domain_classifier(
        documents, table(spark, labels, LABEL_SCHEMA), most_examples=600
    )


def test_posteriors_predict_domains_of_unseen_documents(documents, classifier, rows):
    posteriors_df = predict_domain_posteriors(documents, classifier)
    assert not any(
        operator in get_physical_plan(posteriors_df) for operator in ("Python", "Arrow")
    )
    predictions = posteriors_df.collect()
    assert Counter((doc_id, len(split_words(text))) for doc_id, text in rows) == sum(
        (Counter({(row.doc_id, row.n_tokens): row.rows}) for row in predictions),
        Counter(),
    )
    assert all(sum(row.posteriors) == pytest.approx(1) for row in predictions)
    unseen = [row for row in predictions if (row.doc_id or 0) >= 1000]
    assert (
        np.mean(
            [
                classifier.domains[np.argmax(row.posteriors)]
                == DOMAINS[row.doc_id % 10]
                for row in unseen
            ]
        )
        > 0.95
    )
    posteriors_by_key = {(row.doc_id, row.rows): row.posteriors for row in predictions}
    assert (
        posteriors_by_key[-4, 2] == pytest.approx(posteriors_by_key[-5, 1])
        and max(posteriors_by_key[-3, 1]) < 0.9
    )


@pytest.mark.parametrize(
    "weights, size, greatest", [((3, 5, 2), 1.0, 4.0), ((1, 1, 1), 0.25, 1.0)]
)
def test_expected_token_counts_match_targets(
    documents, classifier, weights, size, greatest
):
    mixture = fit_mixture(
        documents,
        classifier,
        dict(zip(classifier.domains, weights), absent=9),
        size,
        greatest,
    )
    rates = mixture.rates.collect()
    target_tokens = size * sum(row.rows * row.n_tokens for row in rates)
    expected_tokens = sum(
        row.rows * row.n_tokens * row.rate * np.array(row.posteriors) for row in rates
    )
    np.testing.assert_allclose(
        expected_tokens, target_tokens * np.array(weights) / sum(weights), rtol=0.005
    )
    np.testing.assert_allclose(expected_tokens, list(mixture.expected.values()))
    assert all(
        0 <= row.rate <= greatest and abs(row.copies - row.rate) < 1 for row in rates
    )

    sampled = sample_mixture(documents, mixture)
    assert sampled.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    sampled = sampled.collect()
    assert len(sampled) == sum(row.rows * row.copies for row in rates)
    assert sum(len(split_words(row.text)) for row in sampled) == pytest.approx(
        target_tokens, rel=0.2
    )


def test_infeasible_target_samples_entire_domain(documents, classifier):
    mixture = fit_mixture(
        documents, classifier, {"verse": 1}, size=0.5, greatest_rate=1
    )
    assert mixture.expected["verse"] < mixture.target["verse"] / 3
    assert mixture.rates.filter(
        "posteriors[2] > 0.9 AND rate < 1 OR posteriors[2] < 0.0001 AND rate > 0.01"
    ).isEmpty()


def test_empty_labels_or_documents_cause_no_resampling(spark, documents, classifier):
    untrained_classifier = fit_domain_classifier(
        documents, table(spark, [], LABEL_SCHEMA)
    )
    assert fit_mixture(documents, untrained_classifier, {"news": 1}).rates.select(
        "rate", "copies"
    ).distinct().collect() == [(1.0, 1)]
    empty_df = table(spark, [])
    assert sample_mixture(
        empty_df, fit_mixture(empty_df, classifier, {"news": 1})
    ).isEmpty()


def test_query_matches_domain_weights_on_sample_data(spark, sample_dir):
    rates = queries.mixing_rates(spark, sample_dir).collect()
    total_tokens = sum(row.n_tokens for row in rates)
    assert len(rates) == queries.read_table(spark, sample_dir, "documents").count()
    for domain, weight in queries.DOMAIN_WEIGHTS.items():
        token_share = (
            sum(row.n_tokens * row.rate * row.posteriors[domain] for row in rates)
            / total_tokens
        )
        assert token_share == pytest.approx(weight, abs=0.002)

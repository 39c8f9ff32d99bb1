"""Naive Bayes domain classifier for documents, trained on a labelled table and applied in Spark SQL."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirestrata.scratch import materialize

MAX_EXAMPLES = 20_000
NUM_FEATURES = 1 << 15
MAX_DOMAINS = 64
_SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainClassifier:
    """Fitted model: sorted `domains`, their log priors, and log likelihoods `d0`, `d1`, ... per hashed `feature`."""

    domains: list[str]
    log_priors: list[float]
    log_likelihoods: DataFrame


def fit_domain_classifier(
    documents: DataFrame, labels: DataFrame, most_examples: int = MAX_EXAMPLES
) -> DomainClassifier:
    """Train a classifier on the `text` of the documents whose `doc_id` has a `domain` in `labels`.

    Uses a deterministic sample of at most `most_examples` labels. Null ids and domains are dropped, and null texts
    contribute no words. A document with two domains is an example of both. With no examples, the model has no domains.
    """
    examples = (
        labels.selectExpr("doc_id", "string(domain) AS domain").dropna().distinct()
    )
    examples = examples.join(documents.select("doc_id"), "doc_id", "left_semi")
    examples = materialize(
        examples.orderBy(F.xxhash64("doc_id", "domain")).limit(most_examples)
    )
    class_counts = dict(
        examples.groupBy("domain").count().limit(MAX_DOMAINS + 1).collect()
    )
    if len(class_counts) > MAX_DOMAINS:
        raise ValueError(f"The labels name more than {MAX_DOMAINS} domains.")
    domains = sorted(class_counts)
    words = documents.select("doc_id", "text").join(F.broadcast(examples), "doc_id")
    words = words.select("domain", F.explode(_words()).alias("word"))
    count_exprs = [
        F.count_if(F.col("domain") == domain).alias(f"d{index}")
        for index, domain in enumerate(domains)
    ]
    feature_counts = materialize(
        words.groupBy(_hash_word_feature()).agg(F.count("*").alias("all"), *count_exprs)
    )
    domain_cols = feature_counts.columns[2:]
    total_words, *domain_totals = feature_counts.agg(
        *map(F.sum, ["all", *domain_cols])
    ).first()
    # Smooth by interpolating each domain's word frequencies with the overall ones, which avoids bias from domain size.
    log_likelihoods = [
        F.log(
            (1 - _SMOOTHING) * F.col(name) / (total or 1)
            + _SMOOTHING * F.col("all") / (total_words or 1)
        ).alias(name)
        for name, total in zip(domain_cols, domain_totals)
    ]
    return DomainClassifier(
        domains,
        [math.log(class_counts[domain]) for domain in domains],
        feature_counts.select("feature", *log_likelihoods),
    )


def predict_domain_posteriors(
    documents: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    """Return the row count (`rows`), `n_tokens` and per-domain `posteriors` of each distinct (`doc_id`, `text_hash`).

    The full text is tokenized on ASCII whitespace; a null text has no tokens and gets the priors. Words are far
    from independent, so the log likelihood is divided by the square root of the word count. This avoids overconfident
    posteriors for short and mixed documents. Words are aggregated map-side, so only one row per text is shuffled.
    """
    domain_cols = classifier.log_likelihoods.columns[1:]
    words = documents.select("doc_id", text_hash(), "text")
    words = words.select(
        "doc_id", "text_hash", F.posexplode_outer(_words()).alias("place", "word")
    )
    words = words.withColumn("feature", _hash_word_feature()).join(
        F.broadcast(classifier.log_likelihoods), "feature", "left"
    )
    doc_totals = words.groupBy("doc_id", "text_hash").agg(
        F.expr("count_if(nvl(place, 0) = 0) AS rows"),
        F.count("word").alias("words"),
        *(F.sum(name).alias(name) for name in domain_cols),
    )
    log_odds_exprs = [
        f"{log_prior}D + nvl({name}, 0) / sqrt(greatest(words, 1) * rows)"
        for name, log_prior in zip(domain_cols, classifier.log_priors)
    ]
    return (
        doc_totals.selectExpr(
            "*",
            f"CAST(array({', '.join(log_odds_exprs)}) AS array<double>) AS log_odds",
        )
        .selectExpr(
            "*",
            "transform(log_odds, value -> exp(value - array_max(log_odds))) AS odds",
        )
        .selectExpr(
            "doc_id",
            "text_hash",
            "rows",
            "words DIV rows AS n_tokens",
            "transform(odds, value -> value / aggregate(odds, 0D, (total, part) -> total + part)) AS posteriors",
        )
    )


def text_hash() -> Column:
    """Hash `text` to distinguish different texts that share a `doc_id`."""
    return F.xxhash64("text").alias("text_hash")


def _words() -> Column:
    return F.regexp_extract_all("text", F.lit(r"\S+"), 0)


def _hash_word_feature() -> Column:
    return F.when(
        F.isnotnull("word"), F.pmod(F.xxhash64("word"), F.lit(NUM_FEATURES))
    ).alias("feature")

"""Fit sampling rates that rebalance a corpus to target domain weights, given soft domain assignments.

A document with n tokens, rate r and posterior p contributes n * r * p expected tokens to the domains. Starting from
uniform rates, projected gradient descent minimizes the squared distance between these totals and the targets, with
rates clipped between 0 and a maximum. Each iteration is one aggregation over a narrow table and collects only one
value per domain to the driver. The distance is whitened by the Gram matrix of the posteriors, which makes 1 a safe
step size and lets even a tiny domain converge as fast as a large one.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirestrata.llm.domains import (
    DomainClassifier,
    predict_domain_posteriors,
    text_hash,
)
from hirestrata.llm.frames import Materializer, pack_row_struct
from hirestrata.operators.joins import join_null_safe
from hirestrata.scratch import materialize, staging

TOLERANCE = 1e-3
MAX_ITERATIONS = 60
_STEPS_PER_CHECKPOINT = 10


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling `rates`, with the `target` and `expected` token counts per domain.

    `rates` has the columns of `predict_domain_posteriors`, plus `rate` and the number of `copies` to sample per row.
    `copies` is the rate stochastically rounded using a hash of the document, so it is unbiased and reproducible.
    """

    rates: DataFrame
    target: dict[str, float]
    expected: dict[str, float]


def fit_mixture(
    documents: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    size: float = 1.0,
    greatest_rate: float = 4.0,
    seed: int = 0,
) -> Mixture:
    """Fit sampling rates that yield `size` times the tokens in `documents`, split across domains by `weights`.

    Missing weights default to 0, and the weights of domains unknown to the classifier are redistributed among the
    others. Infeasible targets are met as closely as the rate bounds allow; compare `target` with `expected`. If no
    domain has a weight, every rate is `size`. Null or empty texts have no tokens and get the average document's rate.
    Duplicate rows are all counted and share one rate. Only `doc_id` and `text` are read; `doc_id` may be null.
    """
    if size < 0 or greatest_rate <= 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError(
            "Weights and size must not be negative, and the greatest rate must be positive."
        )
    domain_weights = np.array(
        [weights.get(domain, 0.0) for domain in classifier.domains], float
    )
    with staging(documents.sparkSession) as stage:
        df = stage(predict_domain_posteriors(documents, classifier))
        df = df.withColumn("rate", F.lit(float(min(size, greatest_rate))))
        gram = _compute_gram_matrix(df, len(domain_weights))
        domain_tokens = gram.sum(axis=1)
        target = size * (
            domain_tokens.sum() * domain_weights / domain_weights.sum()
            if domain_weights.sum()
            else domain_tokens
        )
        df, expected = _optimize_rates(
            df,
            gram,
            target,
            domain_tokens * min(size, greatest_rate),
            greatest_rate,
            stage,
        )
        uniform_draw = (
            F.shiftrightunsigned(F.xxhash64("doc_id", "text_hash", F.lit(seed)), 11)
            / 2.0**53
        )
        rates = materialize(
            df.withColumn("copies", F.floor(F.col("rate") + uniform_draw))
        )
    return Mixture(
        rates,
        *(
            dict(zip(classifier.domains, totals.tolist()))
            for totals in (target, expected)
        ),
    )


def sample_mixture(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Resample the documents the mixture was fitted on, emitting each row `copies` times with all its columns."""
    copy_counts = mixture.rates.filter("copies > 0").select(
        "doc_id", "text_hash", "copies"
    )
    joined = join_null_safe(
        documents.select("doc_id", text_hash(), pack_row_struct(documents)),
        copy_counts,
        ["doc_id", "text_hash"],
    )
    return joined.selectExpr("row", "explode(sequence(1, copies))").select("row.*")


def _compute_gram_matrix(df: DataFrame, num_domains: int) -> np.ndarray:
    """Compute the token-weighted sum of the outer products of the posteriors."""
    gram = np.zeros((num_domains, num_domains))
    if num_domains:
        by_domain = df.selectExpr(
            "*", "posexplode(posteriors) AS (place, posterior)"
        ).groupBy("place")
        sum_exprs = (
            F.expr(f"sum(rows * n_tokens * posterior * posteriors[{j}])")
            for j in range(num_domains)
        )
        for i, *totals in by_domain.agg(*sum_exprs).collect():
            gram[i] = totals
    return gram


def _optimize_rates(
    df: DataFrame,
    gram: np.ndarray,
    target: np.ndarray,
    expected: np.ndarray,
    greatest_rate: float,
    stage: Materializer,
) -> tuple[DataFrame, np.ndarray]:
    """Run gradient descent until the token totals reach the target or plateau. Return the updated rows and totals."""
    preconditioner = np.linalg.pinv(gram, 1e-9, hermitian=True)
    abs_tolerance = TOLERANCE * target.sum()
    total_exprs = [
        f"sum(rows * n_tokens * rate * posteriors[{index}])"
        for index in range(len(target))
    ]
    for step in range(1, MAX_ITERATIONS + 1):
        if np.abs(expected - target).sum() <= abs_tolerance:
            break
        coefficients = preconditioner @ (expected - target)
        gradient = " + ".join(
            f"{coef:.17e}D * posteriors[{index}]"
            for index, coef in enumerate(coefficients)
        )
        df = df.withColumn(
            "rate",
            F.expr(
                f"least(greatest(rate - ({gradient}), 0D), double('{greatest_rate}'))"
            ),
        )
        df = df if step % _STEPS_PER_CHECKPOINT else stage(df)
        previous = expected
        expected = np.array(df.selectExpr(*total_exprs).first())
        if np.abs(expected - previous).sum() <= abs_tolerance / 20:
            break
    return df, expected

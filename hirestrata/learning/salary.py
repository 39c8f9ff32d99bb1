"""Estimate yearly pay for the many postings that do not state a salary."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirestrata.functions.roles import tokenize_title
from hirestrata.functions.times import utc_timestamp_literal
from hirestrata.functions.values import yearly_pay
from hirestrata.learning.training import in_fixed_order
from hirestrata.scratch import materialize

log = logging.getLogger(__name__)

CATEGORICAL_COLUMNS = (
    "capability_domain",
    "seniority",
    "city",
    "company_clean",
    "is_remote",
    "contract_type",
    "contract_time",
)
NUM_FEATURES = 2**17
# Clip log pay to this many standard deviations from the mean to limit outliers, such as pay with an extra digit.
OUTLIER_DEVIATIONS = 3
# L2 regularization strength, divided by the number of training postings at fit time.
L2_PENALTY = 3.0
MAX_ITERATIONS = 30


@dataclass(frozen=True)
class PayModel:
    """Ridge regression of log pay on title tokens and categorical features, with clipped predictions."""

    lowest: float | None
    highest: float | None
    fitted: LinearRegressionModel | None = None

    def estimate(self, postings: DataFrame) -> DataFrame:
        """Add `estimated_pay`, which is null only if the training set was empty."""
        if self.fitted is None:
            return postings.withColumn(
                "estimated_pay", F.exp(F.lit(self.lowest).cast("double"))
            )
        predictions = self.fitted.transform(
            _with_features(postings, self.fitted.numFeatures)
        )
        return predictions.select(
            *postings.columns,
            F.exp(self.plausible(F.col("prediction"))).alias("estimated_pay"),
        )

    def plausible(self, log_pay: Column) -> Column:
        """Clip `log_pay` to the range [`lowest`, `highest`]."""
        return F.least(F.greatest(log_pay, F.lit(self.lowest)), F.lit(self.highest))


def train(labelled_df: DataFrame, num_features: int = NUM_FEATURES) -> PayModel:
    """Fit a model of `stated_pay`, hashing all tokens and categories into `num_features` buckets."""
    log_pay = F.log("stated_pay")
    # Round away floating-point differences caused by summation order, so that reruns are reproducible.
    moments = F.round(F.avg(log_pay), 6), F.round(F.stddev_pop(log_pay), 6)
    count, mean, stddev = labelled_df.agg(F.count("*"), *moments).first()
    if not stddev:
        return PayModel(mean, mean)
    bounds = PayModel(
        mean - OUTLIER_DEVIATIONS * stddev, mean + OUTLIER_DEVIATIONS * stddev
    )
    examples = _with_features(labelled_df, num_features).select(
        "job_id", "features", bounds.plausible(log_pay).alias("label")
    )
    regression = LinearRegression(
        regParam=L2_PENALTY / count,
        standardization=False,
        solver="l-bfgs",
        maxIter=MAX_ITERATIONS,
    )
    with in_fixed_order(examples, count, ["job_id", "label"]) as train_df:
        return PayModel(bounds.lowest, bounds.highest, regression.fit(train_df))


def estimate_pay(silver: DataFrame, held_out_from: datetime | str) -> DataFrame:
    """Return each posting's `stated_pay`, if any, and its `estimated_pay`.

    The model is trained on postings created before `held_out_from`. Later postings are held out for evaluation,
    and their median absolute error is logged.
    """
    stated_pay = yearly_pay().alias("stated_pay")
    postings = materialize(
        silver.select(
            "job_id", "created", "title_clean", *CATEGORICAL_COLUMNS, stated_pay
        )
    )
    labelled_df = postings.filter("stated_pay IS NOT NULL")
    is_train = F.col("created") < utc_timestamp_literal(held_out_from)
    model = train(labelled_df.filter(is_train))
    held_out_df = model.estimate(labelled_df.filter(~is_train))
    median_abs_error = held_out_df.agg(
        F.expr("percentile_approx(abs(estimated_pay - stated_pay), 0.5)")
    ).first()[0]
    log.info("Median absolute error on held-out pay: %s", median_abs_error)
    return model.estimate(postings).select("job_id", "stated_pay", "estimated_pay")


def _with_features(postings: DataFrame, num_features: int) -> DataFrame:
    """Add `terms` and `features`. Feature hashing bounds model size regardless of company, city and word cardinality."""
    categories = F.array(
        *(F.expr(f"concat_ws('=', '{name}', {name})") for name in CATEGORICAL_COLUMNS)
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(
        postings.withColumn(
            "terms", F.concat(categories, tokenize_title("title_clean"))
        )
    )

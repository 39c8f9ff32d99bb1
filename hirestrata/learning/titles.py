"""Train job title classifiers on hand-labelled data, for labels such as capability domain or seniority."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirestrata.functions.roles import tokenize_title
from hirestrata.functions.times import utc_timestamp_literal
from hirestrata.learning.training import in_fixed_order

log = logging.getLogger(__name__)

NUM_FEATURES = 2**15
CHAR_NGRAM_LENGTH = 4
# L2 regularization strength, divided by the number of examples so that it weakens as the training set grows.
REGULARIZATION_STRENGTH = 1.0
MAX_ITERATIONS = 30


@dataclass(frozen=True)
class TitleModel:
    """Logistic regression on title unigrams, bigrams and character n-grams. Not fitted with fewer than two labels."""

    labels: list[str]
    fitted: PipelineModel | None = None

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted` and `confidence` for `job_title`. Both are null if the training set was empty."""
        if self.fitted is None:
            label, confidence = (self.labels[0], 1.0) if self.labels else (None, None)
            return df.withColumns(
                {
                    "predicted": F.lit(label).cast("string"),
                    "confidence": F.lit(confidence).cast("double"),
                }
            )
        return self.fitted.transform(
            _with_terms(df.withColumn("words", tokenize_title("job_title")))
        ).select(
            *df.columns,
            F.get(F.lit(self.labels), F.col("prediction").cast("int")).alias(
                "predicted"
            ),
            F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
        )

    def accuracy(self, labelled_df: DataFrame, label: str) -> float | None:
        """Return the fraction of rows whose `label` column is predicted correctly, or None if there are no rows."""
        is_correct = (F.col("predicted") == F.col(label)).cast("int")
        return (
            self.predict(labelled_df.select("job_title", label))
            .agg(F.avg(is_correct))
            .first()[0]
        )


def train(
    labelled_df: DataFrame, label: str, num_features: int = NUM_FEATURES
) -> TitleModel:
    """Fit a model that predicts the `label` column from `job_title`. Duplicates are aggregated into sample weights.

    Every term, however rare, is hashed into one of `num_features` buckets.
    """
    label_counts = dict(labelled_df.groupBy(label).count().collect())
    labels = sorted(label_counts)
    if len(labels) < 2:
        return TitleModel(labels)
    label_index = (F.array_position(F.lit(labels), F.col(label)) - 1).alias("label")
    examples = labelled_df.groupBy(
        tokenize_title("job_title").alias("words"), label_index
    ).count()
    count = sum(label_counts.values())
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
        LogisticRegression(
            weightCol="count",
            regParam=REGULARIZATION_STRENGTH / count,
            standardization=False,
            maxIter=MAX_ITERATIONS,
        ),
    ]
    with in_fixed_order(_with_terms(examples), count, ["words", "label"]) as train_df:
        return TitleModel(labels, Pipeline(stages=stages).fit(train_df))


def train_and_score(
    title_labels: DataFrame, label: str, held_out_from: datetime | str
) -> tuple[TitleModel, float | None]:
    """Train on titles labelled before `held_out_from`; return the model and its accuracy on the held-out titles."""
    valid_df = title_labels.dropna(subset=["job_title", label])
    is_train = F.col("labelled_at") < utc_timestamp_literal(held_out_from)
    model = train(valid_df.filter(is_train), label)
    accuracy = model.accuracy(valid_df.filter(~is_train), label)
    log.info("Held-out accuracy for %s: %s", label, accuracy)
    return model, accuracy


def label_titles(
    bronze: DataFrame,
    title_labels: DataFrame,
    label: str,
    held_out_from: datetime | str,
) -> DataFrame:
    """Train on hand-labelled titles and predict the `label` column for each distinct title in either input."""
    model, _ = train_and_score(title_labels, label, held_out_from)
    return model.predict(
        bronze.select("job_title")
        .union(title_labels.select("job_title"))
        .dropna()
        .distinct()
    )


def _with_terms(df: DataFrame) -> DataFrame:
    """Add `terms` derived from `words`: unigrams, bigrams, character n-grams and a constant '^' token.

    Character n-grams help the model generalize to other spellings and languages.
    """
    bigrams = "zip_with(array_prepend(words, '^'), array_append(words, '$'), (one, next) -> concat(one, ' ', next))"
    char_ngrams = f"regexp_extract_all(concat('<', array_join(words, '> <'), '>'), '(?=([^ ]{{{CHAR_NGRAM_LENGTH}}}))')"
    terms = f"concat(array('^'), transform(words, word -> concat('=', word)), {bigrams}, {char_ngrams})"
    return df.withColumn("terms", F.expr(terms))

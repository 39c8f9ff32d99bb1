"""Build training sequences from raw documents: toxicity filtering, exact and near deduplication, mixing and packing.

Each stage consumes the full output of the previous one. All stages except the last preserve their input schema.
Models are always trained on the `documents` and `labels` tables, regardless of a stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirestrata.llm.exact_copies import drop_exact_duplicates
from hirestrata.llm.mixing import sample_mixture, fit_mixture
from hirestrata.llm.near_copies import drop_near_duplicates
from hirestrata.llm.queries import (
    DOMAIN_WEIGHTS,
    train_domain_classifier,
    repartition_small_scan,
    read_table,
    train_toxicity_model,
    build_training_sequences,
)
from hirestrata.llm.toxicity import drop_toxic
from hirestrata.scratch import materialize

# Upsampling would reintroduce duplicates, so the mixture must be smaller than the corpus to meet its target weights.
MIXTURE_SIZE_RATIO = 0.65


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `labels` table."""
    return drop_toxic(repartition_small_scan(docs), train_toxicity_model(spark, sf_dir))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, keeping the first document for each distinct text."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the first document in each cluster."""
    return drop_near_duplicates(repartition_small_scan(docs))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that each domain reaches its target share of tokens."""
    classifier = train_domain_classifier(spark, sf_dir)
    return sample_mixture(
        docs,
        fit_mixture(
            docs, classifier, DOMAIN_WEIGHTS, MIXTURE_SIZE_RATIO, greatest_rate=1.0
        ),
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences of token IDs."""
    return build_training_sequences(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("jaccard_join", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

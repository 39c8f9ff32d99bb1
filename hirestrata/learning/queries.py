"""Predefined queries that run the models on a directory of input tables.

Each takes `(spark, data_dir)`. Holdout metrics and other diagnostics are written to the `hirestrata` logger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirestrata.learning import forecast, roles, salary, segments, themes, titles
from hirestrata.plans.trials import gold_rows, derive_silver
from hirestrata.sources.inputs import read_input

HOLDOUT_START_DATE = "2026-01-01"


def learn_capability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on `title_labels` and predict each title's capability domain, even where keyword rules return 'other'."""
    return _label_all_titles(spark, data_dir, "capability_label").withColumnRenamed(
        "predicted", "predicted_domain"
    )


def learn_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on `title_labels` and predict each title's seniority, avoiding keyword rules' false substring matches."""
    return _label_all_titles(spark, data_dir, "seniority_label").withColumnRenamed(
        "predicted", "predicted_seniority"
    )


def learn_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each posting's annual pay and return it alongside the stated pay."""
    return salary.estimate_pay(derive_silver(spark, data_dir), HOLDOUT_START_DATE)


def forecast_company_hiring(
    spark: SparkSession, data_dir: str, last_known: str = "2025-11"
) -> DataFrame:
    """Return each company's forecast and actual tech postings for the three months after `last_known`."""
    return forecast.forecast_hiring(gold_rows(spark, data_dir), last_known)


def company_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each company to one of five strategy segments based on its tech mix."""
    return segments.segment_companies(gold_rows(spark, data_dir)).drop("mix")


def discover_capabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover themes in unclassified postings and propose a domain and keywords for each."""
    return themes.discover_themes(derive_silver(spark, data_dir))


def canonical_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw job title to its canonical role."""
    return roles.canonical_roles(read_input(spark, data_dir, "raw_job_postings"))


def _label_all_titles(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    bronze = read_input(spark, data_dir, "raw_job_postings")
    title_labels = read_input(spark, data_dir, "title_labels")
    return titles.label_titles(bronze, title_labels, label, HOLDOUT_START_DATE)

"""Map each distinct raw Bronze value to its derived Silver value, to trace how a posting was labeled.

Values are aggregated first, so each rule is evaluated once per distinct value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirestrata.functions.text import (
    extract_city,
    mentions_remote,
    normalize_company_name,
)
from hirestrata.functions.titles import classify_capability, classify_seniority
from hirestrata.operators.joins import join_null_safe


def title_seniorities(bronze: DataFrame) -> DataFrame:
    """Return each distinct title with its seniority level."""
    return _count_titles(bronze).select(
        "job_title", classify_seniority("title_clean").alias("seniority"), "row_count"
    )


def title_capabilities(bronze: DataFrame) -> DataFrame:
    """Return each distinct title with its capability domain."""
    return _count_titles(bronze).select(
        "job_title",
        classify_capability("title_clean").alias("capability_domain"),
        "row_count",
    )


def company_spellings(bronze: DataFrame) -> DataFrame:
    """Return each searched name with its normalized form and the number of spellings that share that form."""
    names = _count_rows_by(bronze, "company_name_searched").select(
        "company_name_searched",
        normalize_company_name("company_name_searched").alias("company_clean"),
        "row_count",
    )
    spelling_counts = names.groupBy("company_clean").agg(
        F.count("*").alias("spellings")
    )
    return join_null_safe(names, spelling_counts, ["company_clean"])


def cities_and_remote(bronze: DataFrame) -> DataFrame:
    """Return each distinct (title, location) pair with its city and remote flag."""
    return _count_rows_by(bronze, "job_title", "location").select(
        "job_title",
        "location",
        extract_city("location").alias("city"),
        mentions_remote("job_title", "location").alias("is_remote"),
        "row_count",
    )


def _count_rows_by(bronze: DataFrame, *columns: str) -> DataFrame:
    return bronze.groupBy(*columns).agg(F.count("*").alias("row_count"))


def _count_titles(bronze: DataFrame) -> DataFrame:
    return _count_rows_by(
        bronze.filter("job_title IS NOT NULL"), "job_title"
    ).withColumn("title_clean", F.lower("job_title"))

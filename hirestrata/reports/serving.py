"""Serving queries over Gold for analysts and the dashboard.

On the stored table, filtering by month prunes the scan to that month's partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirestrata.operators.ranking import top_per_group
from hirestrata.sources.lakehouse import LAYERS, Lakehouse


def total_jobs() -> Column:
    """Return an aggregate expression that sums Gold's `job_count`."""
    return F.sum("job_count").alias("total_jobs")


def sql(lake: Lakehouse, statement: str) -> DataFrame:
    """Run a Spark SQL statement with `{bronze}`, `{silver}` and `{gold}` bound to the stored tables."""
    return lake.spark.sql(
        statement, **{layer: getattr(lake, layer).read() for layer in LAYERS}
    )


def primary_focus(gold: DataFrame, month: str) -> DataFrame:
    """Return each company's top tech domain for a month, by posting count descending. Tied domains each get a row."""
    return (
        gold.filter((F.col("year_month") == month) & F.col("dominant_capability"))
        .select("company_clean", "capability_domain", "job_count", "tech_share")
        .orderBy(F.desc("job_count"))
    )


def company_focus_history(gold: DataFrame, company: str) -> DataFrame:
    """Return a company's monthly tech mix, ordered by month and domain rank, with undated postings last."""
    return (
        gold.filter(F.col("company_clean") == company)
        .orderBy(F.asc_nulls_last("year_month"), "capability_rank")
        .select("year_month", "capability_domain", "job_count", "tech_share")
    )


def domain_demand(gold: DataFrame, month: str) -> DataFrame:
    """Return total postings per tech domain across all companies for a month, in descending order."""
    month_rows = gold.filter(F.col("year_month") == month)
    return (
        month_rows.groupBy("capability_domain")
        .agg(total_jobs())
        .orderBy(F.desc("total_jobs"))
    )


def domain_leaders(gold: DataFrame, domain: str, month: str) -> DataFrame:
    """List all companies hiring in a domain and month, ordered by posting count descending."""
    return (
        gold.filter(
            (F.col("capability_domain") == domain) & (F.col("year_month") == month)
        )
        .select("company_clean", "job_count", "tech_share")
        .orderBy(F.desc("job_count"))
    )


def domain_totals(gold: DataFrame) -> DataFrame:
    """Compute all-time postings, share and rank per tech domain. The global windows process one row per domain."""
    return (
        gold.groupBy("capability_domain")
        .agg(total_jobs())
        .withColumn(
            "market_share",
            F.col("total_jobs") / F.sum("total_jobs").over(Window.partitionBy()),
        )
        .withColumn("demand_rank", F.rank().over(Window.orderBy(F.desc("total_jobs"))))
    )


def domain_trend(gold: DataFrame) -> DataFrame:
    """Count postings, hiring companies and companies where the domain is dominant, per month and tech domain."""
    return gold.groupBy("year_month", "capability_domain").agg(
        total_jobs(),
        F.count("*").alias("hiring_companies"),
        F.count_if("dominant_capability").alias("focused_companies"),
    )


def strongest_companies(gold: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` companies by all-time posting count in each tech domain."""
    totals = gold.groupBy("capability_domain", "company_clean").agg(total_jobs())
    order_by = [F.desc("total_jobs"), "company_clean"]
    top_companies = top_per_group(
        totals, ["capability_domain"], order_by, count, "company_rank"
    )
    return top_companies.select(
        "capability_domain", "company_rank", "company_clean", "total_jobs"
    )


def gold_profile(gold: DataFrame) -> DataFrame:
    """Return a single-row summary of a Gold result for review before publishing."""
    months = F.collect_set("year_month")
    return gold.agg(
        F.count("*").alias("gold_rows"),
        F.count_distinct("company_clean").alias("companies"),
        F.array_size(months).cast("long").alias("month_count"),
        F.array_join(F.sort_array(months), ",").alias("months_covered"),
        F.count_if(F.col("year_month").isNull()).alias("undated_rows"),
    )

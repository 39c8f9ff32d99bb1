"""Workforce reports on hiring by company, location, seniority and contract type, built from Silver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirestrata.functions.times import format_year_month
from hirestrata.functions.titles import is_tech
from hirestrata.operators.joins import join_null_safe
from hirestrata.operators.ranking import most_frequent, share_of_group, top_per_group

SCORECARD_DOMAINS = ("data_ai", "engineering", "cloud_infra", "security", "networking")
SUBTOTAL_DIMENSIONS = ("capability_domain", "seniority", "is_remote", "contract_type")


def postings() -> Column:
    """Return a row count aggregate aliased as `postings`."""
    return F.count("*").alias("postings")


def company_scorecard(silver: DataFrame) -> DataFrame:
    """Return one row per company with postings per tech domain, remote share, city count and active period."""
    domain_counts = (
        F.count_if(F.col("capability_domain") == name).alias(f"{name}_jobs")
        for name in SCORECARD_DOMAINS
    )
    return silver.groupBy("company_clean").agg(
        postings(),
        *domain_counts,
        F.count_if(~is_tech()).alias("non_tech_jobs"),
        (F.count_if("is_remote") / F.count("*")).alias("remote_share"),
        F.count_distinct(F.nullif("city", F.lit(""))).alias("cities"),
        format_year_month(F.min("created")).alias("first_month"),
        format_year_month(F.max("created")).alias("last_month"),
    )


def seniority_mix(silver: DataFrame) -> DataFrame:
    """Return each company's seniority distribution per domain, alongside the market-wide distribution."""
    counts_df = silver.groupBy("company_clean", "capability_domain", "seniority").agg(
        postings()
    )
    market_share = share_of_group("postings", "capability_domain").alias(
        "market_level_share"
    )
    market_df = (
        counts_df.groupBy("capability_domain", "seniority")
        .agg(F.sum("postings").alias("postings"))
        .select("capability_domain", "seniority", market_share)
    )
    company_df = counts_df.withColumn(
        "level_share", share_of_group("postings", "company_clean", "capability_domain")
    )
    return join_null_safe(company_df, market_df, ["capability_domain", "seniority"])


def remote_share_trend(silver: DataFrame) -> DataFrame:
    """Return the share of remote postings and the number of companies hiring remotely, per domain and month."""
    return silver.groupBy("capability_domain", "year_month").agg(
        postings(),
        F.count_if("is_remote").alias("remote_postings"),
        (F.count_if("is_remote") / F.count("*")).alias("remote_share"),
        F.count_distinct(F.when(F.col("is_remote"), F.col("company_clean"))).alias(
            "remote_companies"
        ),
    )


def city_hubs(silver: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` cities by on-site postings in each domain, each with its top hiring company."""
    on_site_df = silver.filter(~F.col("is_remote") & (F.col("city") != ""))
    company_counts_df = on_site_df.groupBy(
        "capability_domain", "city", "company_clean"
    ).agg(postings())
    cities_df = company_counts_df.groupBy("capability_domain", "city").agg(
        F.sum("postings").alias("postings"),
        F.count("company_clean").alias("companies"),
        most_frequent("company_clean", "postings").alias("top_company"),
    )
    top_cities_df = top_per_group(
        cities_df,
        ["capability_domain"],
        [F.desc("postings"), "city"],
        count,
        "city_rank",
    )
    return top_cities_df.select(
        "capability_domain", "city_rank", "city", "postings", "companies", "top_company"
    )


def hiring_subtotals(silver: DataFrame) -> DataFrame:
    """Cube posting and company counts over the four dimensions; `totalled` is the grouping ID bitmask.

    Postings are pre-aggregated per company so that the cube's 16x row expansion applies to counts, not raw postings.
    """
    company_counts_df = silver.groupBy(*SUBTOTAL_DIMENSIONS, "company_clean").agg(
        postings()
    )
    subtotals_df = company_counts_df.cube(*SUBTOTAL_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("totalled"),
        F.sum("postings").alias("postings"),
        F.count_distinct("company_clean").alias("companies"),
    )
    return subtotals_df.select(
        "totalled", *SUBTOTAL_DIMENSIONS, "postings", "companies"
    )

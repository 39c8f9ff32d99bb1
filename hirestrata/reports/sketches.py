"""Approximate metrics computed from bounded-size sketches, without shuffling the raw values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from hirestrata.reports.pay import with_pay
from hirestrata.schemas import LONG, TEXT, build_schema
from hirestrata.sources.lakehouse import Lakehouse
from hirestrata.sources.tables import Table

# 2 ** 14 registers: 16 KB per sketch at most, for a standard error of 0.8%.
HLL_PRECISION_BITS = 14

# Quantile rank error is at most 0.1% of a group's rows.
QUANTILE_ACCURACY = 1000
PAY_QUANTILES = {"pay_p10": 0.1, "pay_p50": 0.5, "pay_p90": 0.9}

# At this capacity, a title's count error is below 0.1% of its domain's postings, so a 0.75% threshold
# includes every title with at least a 1% share and none below 0.5%.
TITLE_SKETCH_CAPACITY = 5000
MIN_FREQUENT_SHARE = 0.0075
MAX_FREQUENT_TITLES = 200

BREADTH_SUMMARY_SCHEMA = build_schema(
    capability_domain=TEXT,
    year_month=TEXT,
    postings=LONG,
    companies=BinaryType(),
    titles=BinaryType(),
)


def breadth_summaries(lake: Lakehouse) -> Table:
    """Return the table that stores one row of sketches per domain and month."""
    return lake.table(
        "gold", "breadth_summaries", BREADTH_SUMMARY_SCHEMA, ["year_month"]
    )


def store_breadth_summaries(lake: Lakehouse, silver: DataFrame) -> None:
    """Write HyperLogLog sketches of companies and titles per domain, overwriting the month partitions in `silver`."""
    summaries = silver.groupBy("capability_domain", "year_month").agg(
        F.count("*").alias("postings"),
        F.hll_sketch_agg(F.xxhash64("company_clean"), HLL_PRECISION_BITS).alias(
            "companies"
        ),
        F.hll_sketch_agg(F.xxhash64("title_clean"), HLL_PRECISION_BITS).alias("titles"),
    )
    breadth_summaries(lake).replace_partitions(summaries)


def market_breadth(lake: Lakehouse) -> DataFrame:
    """Estimate distinct companies and titles per domain, monthly and all-time ('all'), using only stored sketches."""
    periods = F.array(F.coalesce("year_month", F.lit("undated")), F.lit("all"))
    return (
        breadth_summaries(lake)
        .read()
        .withColumn("period", F.explode(periods))
        .groupBy("capability_domain", "period")
        .agg(
            F.sum("postings").alias("postings"),
            F.hll_sketch_estimate(F.hll_union_agg("companies")).alias(
                "approx_companies"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("titles")).alias("approx_titles"),
        )
    )


def salary_quantiles(silver: DataFrame) -> DataFrame:
    """Estimate p10, median and p90 pay per domain and month."""
    estimates = F.percentile_approx(
        "pay", list(PAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_cols = (
        estimates[index].alias(name) for index, name in enumerate(PAY_QUANTILES)
    )
    return (
        with_pay(silver)
        .groupBy("capability_domain", "year_month")
        .agg(F.count("*").alias("paid_postings"), *quantile_cols)
    )


def frequent_titles(silver: DataFrame) -> DataFrame:
    """Return titles that account for about 1% or more of their domain's postings, with estimated counts."""
    top_titles = silver.groupBy("capability_domain").agg(
        F.expr(
            f"approx_top_k(title_clean, {MAX_FREQUENT_TITLES}, {TITLE_SKETCH_CAPACITY}) AS titles"
        ),
        F.count("*").alias("domain_postings"),
    )
    exploded_titles = F.inline("titles").alias("title_clean", "approx_postings")
    title_counts = top_titles.select(
        "capability_domain", exploded_titles, "domain_postings"
    )
    return title_counts.filter(
        F.col("approx_postings") >= F.col("domain_postings") * MIN_FREQUENT_SHARE
    )

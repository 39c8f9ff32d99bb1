"""Posting history reports: edits, reposts and late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirestrata.operators.sessions import sessionize
from hirestrata.operators.versions import build_version_history
from hirestrata.plans.gold import GRAIN, compute_tech_mix
from hirestrata.scratch import materialize

VERSIONED_COLUMNS = ("job_title", "location", "salary_min", "salary_max")
VACANCY_KEY = ("company_clean", "title_clean", "city")
REPOST_GAP_DAYS = 30
_REPOST_ELIGIBLE_FILTER = "job_id IS NOT NULL AND created IS NOT NULL"


def posting_versions(bronze: DataFrame) -> DataFrame:
    """Build each posting's SCD Type 2 history from its Bronze observations. The current version has a null `valid_to`."""
    return build_version_history(
        bronze.filter("job_id IS NOT NULL"), "job_id", "extracted_at", VERSIONED_COLUMNS
    )


def repost_chains(silver: DataFrame, gap_days: int = REPOST_GAP_DAYS) -> DataFrame:
    """Find vacancies reposted under a new ID within `gap_days`, which inflate a company's hiring signal."""
    chains = sessionize(
        silver.filter(_REPOST_ELIGIBLE_FILTER),
        VACANCY_KEY,
        ["created", "job_id"],
        gap_days,
    ).filter("events > 1")
    return chains.selectExpr(
        "first.job_id AS first_job_id",
        "last.job_id AS last_job_id",
        *VACANCY_KEY,
        "first.created AS first_created",
        "last.created AS last_created",
        "events AS postings",
    )


def vacancy_tech_mix(silver: DataFrame, gap_days: int = REPOST_GAP_DAYS) -> DataFrame:
    """Compute Gold metrics with each repost chain counted once, in the month of its first posting."""
    keys = [*VACANCY_KEY, "capability_domain"]
    silver = materialize(silver.select("job_id", *keys, "created", "year_month"))
    chains = sessionize(
        silver.filter(_REPOST_ELIGIBLE_FILTER),
        keys,
        ["created", "year_month"],
        gap_days,
    )
    ineligible = silver.filter(f"NOT ({_REPOST_ELIGIBLE_FILTER})").select(*GRAIN)
    return compute_tech_mix(
        chains.withColumn("year_month", F.col("first.year_month"))
        .select(*GRAIN)
        .union(ineligible)
    )


def month_completeness(silver: DataFrame) -> DataFrame:
    """Estimate the fraction of each month's postings fetched so far and the expected final count.

    Postings can arrive months after creation, so recent months always appear to decline. The chain-ladder method
    estimates the shortfall: for each `day` since the start of a month, it computes the fraction of older months'
    cumulative postings that arrived on that day. Months that have not reached that day are assumed to be missing the
    same fraction. All windows run after aggregation, so their size is bounded by the date range.
    """
    fetched_on = F.to_date("extracted_at").alias("fetched_on")
    daily_counts = (
        silver.filter("created IS NOT NULL")
        .groupBy("year_month", fetched_on)
        .agg(F.count("*").alias("postings"))
    )
    month_start = F.to_date(F.concat("year_month", F.lit("-01")))
    total_postings = F.sum("postings").alias("postings")
    arrivals = daily_counts.groupBy(
        F.datediff("fetched_on", month_start).alias("day")
    ).agg(total_postings)
    monthly_counts = daily_counts.groupBy("year_month").agg(
        total_postings, F.max("fetched_on").alias("fetched_on")
    )
    month_age_days = F.datediff(
        F.max("fetched_on").over(Window.partitionBy()), month_start
    )
    timeline = arrivals.unionByName(
        monthly_counts.withColumn("day", month_age_days), allowMissingColumns=True
    )

    # The running total adds postings on their arrival day and subtracts them once `day` exceeds their month's age.
    is_arrival = F.col("year_month").isNull()
    delta = F.when(is_arrival, F.col("postings")).otherwise(-F.col("postings"))
    running_total = F.sum(delta).over(
        Window.orderBy("day", F.asc_nulls_first("year_month"))
    )
    later_days_window = Window.orderBy(F.desc("day"), F.desc_nulls_last("year_month"))
    return (
        timeline.withColumn(
            "came_earlier",
            F.when(is_arrival, 1 - F.col("postings") / running_total).otherwise(1.0),
        )
        .select(
            "year_month",
            "postings",
            F.product("came_earlier").over(later_days_window).alias("completeness"),
        )
        .filter(~is_arrival)
        .withColumn("expected_postings", F.try_divide("postings", "completeness"))
    )

"""Tech hiring trend reports built from Gold.

Gold has at most five rows per company and month, so a window partitioned by company is bounded by the number of
months, regardless of how many postings the company has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirestrata.functions.times import (
    from_month_index,
    to_month_index,
    format_quarter,
    shift_month,
)
from hirestrata.functions.titles import TECH_DOMAINS
from hirestrata.operators.joins import join_null_safe
from hirestrata.operators.ranking import share_of_group
from hirestrata.plans.gold import GRAIN
from hirestrata.reports.serving import total_jobs
from hirestrata.scratch import materialize

ROLLING_MONTHS = 3
FOLLOW_UP_MONTHS = 3
SURGE_BASELINE_MONTHS = 6
SURGE_FACTOR = 3
MIN_SURGE_POSTINGS = 5
TOP_COMPANY_COUNT = 5


def with_month_index(gold: DataFrame) -> DataFrame:
    """Drop undated rows from Gold and add `month_no` for month arithmetic."""
    return gold.filter(F.col("year_month").isNotNull()).withColumn(
        "month_no", to_month_index("year_month")
    )


def focus_shifts(gold: DataFrame) -> DataFrame:
    """Find the months in which a company's dominant domains differ from those of its previous active month."""
    dominant = with_month_index(gold).filter("dominant_capability")
    monthly_focus = dominant.groupBy(
        "company_clean", "year_month", "total_tech_jobs"
    ).agg(
        F.array_join(F.sort_array(F.collect_list("capability_domain")), ",").alias(
            "focus"
        )
    )
    company_window = Window.partitionBy("company_clean").orderBy("year_month")
    return monthly_focus.select(
        "company_clean",
        "year_month",
        F.lag("year_month").over(company_window).alias("previous_month"),
        F.lag("focus").over(company_window).alias("previous_focus"),
        "focus",
        "total_tech_jobs",
    ).filter("focus <> previous_focus")


def domain_growth(gold: DataFrame) -> DataFrame:
    """Compute each domain's monthly postings, running total and growth, filling missing months with zero.

    All windows run after aggregation, so they process only one row per domain and month.
    """
    monthly = (
        with_month_index(gold)
        .groupBy("capability_domain", "month_no")
        .agg(total_jobs())
    )
    global_window = Window.partitionBy()
    domain_window = Window.partitionBy("capability_domain").orderBy("month_no")
    # Each row generates the missing months after it; a domain's first row also generates those before it.
    is_first = F.lag("month_no").over(domain_window).isNull()
    start_month = F.when(is_first, F.min("month_no").over(global_window)).otherwise(
        F.col("month_no")
    )
    end_month = F.coalesce(
        F.lead("month_no").over(domain_window) - 1,
        F.max("month_no").over(global_window),
    )
    gap_filled = (
        monthly.withColumn("months", F.sequence(start_month, end_month))
        .withColumnRenamed("month_no", "active_month")
        .withColumn("month_no", F.explode("months"))
        .withColumn("total_jobs", F.expr("if(month_no = active_month, total_jobs, 0)"))
    )

    def compute_growth(lag_months: int) -> Column:
        previous_jobs = F.lag("total_jobs", lag_months).over(domain_window)
        return F.try_divide(F.col("total_jobs") - previous_jobs, previous_jobs)

    return gap_filled.select(
        "capability_domain",
        from_month_index(F.col("month_no")).alias("year_month"),
        "total_jobs",
        F.sum("total_jobs").over(domain_window).alias("running_jobs"),
        compute_growth(1).alias("month_growth"),
        compute_growth(12).alias("year_growth"),
    )


def rolling_tech_mix(gold: DataFrame, months: int = ROLLING_MONTHS) -> DataFrame:
    """Compute each company's tech mix over a rolling window of `months` calendar months ending at each active month."""
    counts = (
        F.expr(f"sum(if(capability_domain = '{domain}', job_count, 0)) AS {domain}")
        for domain in TECH_DOMAINS
    )
    monthly = (
        with_month_index(gold)
        .groupBy("company_clean", "year_month", "month_no")
        .agg(*counts)
    )
    rolling_window = (
        Window.partitionBy("company_clean")
        .orderBy("month_no")
        .rangeBetween(1 - months, 0)
    )
    rolling_counts = monthly.withColumns(
        {domain: F.sum(domain).over(rolling_window) for domain in TECH_DOMAINS}
    )
    return (
        rolling_counts.withColumn("rolling_total", F.expr(" + ".join(TECH_DOMAINS)))
        .unpivot(
            ["company_clean", "year_month", "rolling_total"],
            TECH_DOMAINS,
            "capability_domain",
            "rolling_jobs",
        )
        .filter("rolling_jobs > 0")
        .select(
            "company_clean",
            "year_month",
            "capability_domain",
            "rolling_jobs",
            "rolling_total",
        )
        .withColumn("rolling_share", F.col("rolling_jobs") / F.col("rolling_total"))
    )


def hiring_surges(gold: DataFrame) -> DataFrame:
    """Find the months in which a company posts at least three times its average over the previous six months."""
    monthly = materialize(
        with_month_index(gold)
        .select("company_clean", "year_month", "month_no", "total_tech_jobs")
        .distinct()
    )
    first_month = monthly.agg(F.min("month_no")).scalar()
    baseline_window = (
        Window.partitionBy("company_clean")
        .orderBy("month_no")
        .rangeBetween(-SURGE_BASELINE_MONTHS, -1)
    )
    jobs = F.col("total_tech_jobs")
    prior_jobs = F.col("prior_jobs")
    return (
        monthly.withColumn(
            "prior_jobs", F.coalesce(F.sum(jobs).over(baseline_window), F.lit(0))
        )
        .filter(F.col("month_no") >= first_month + SURGE_BASELINE_MONTHS)
        .filter(
            (jobs >= MIN_SURGE_POSTINGS)
            & (jobs * SURGE_BASELINE_MONTHS >= prior_jobs * SURGE_FACTOR)
        )
        .select("company_clean", "year_month", jobs, prior_jobs)
        .withColumn(
            "surge_ratio", F.try_divide(jobs * SURGE_BASELINE_MONTHS, prior_jobs)
        )
    )


def intensity_rank_movers(gold: DataFrame, month: str) -> DataFrame:
    """Compute the change in each company's tech hiring rank from the previous month to `month`."""
    previous_month = shift_month(month, -1)

    def get_month_value(year_month: str, column: str) -> Column:
        return F.max(F.when(F.col("year_month") == year_month, F.col(column)))

    places_gained = F.col("previous_rank") - F.col("current_rank")
    movement = (
        F.when(F.col("previous_rank").isNull(), "entered")
        .when(F.col("current_rank").isNull(), "left")
        .when(places_gained > 0, "up")
        .when(places_gained < 0, "down")
        .otherwise("same")
    )
    return (
        gold.filter(F.col("year_month").isin(previous_month, month))
        .groupBy("company_clean")
        .agg(
            get_month_value(previous_month, "tech_intensity_rank").alias(
                "previous_rank"
            ),
            get_month_value(month, "tech_intensity_rank").alias("current_rank"),
            F.zeroifnull(get_month_value(previous_month, "total_tech_jobs")).alias(
                "previous_jobs"
            ),
            F.zeroifnull(get_month_value(month, "total_tech_jobs")).alias(
                "current_jobs"
            ),
        )
        .withColumns({"places_gained": places_gained, "movement": movement})
    )


def new_capability_entries(gold: DataFrame) -> DataFrame:
    """Find when a company with prior tech postings first posts in a new domain, and count its follow-up postings."""
    company_window = Window.partitionBy("company_clean").orderBy("month_no")
    domain_window = Window.partitionBy("company_clean", "capability_domain").orderBy(
        "month_no"
    )
    return (
        with_month_index(gold)
        .withColumn(
            "earlier_jobs",
            F.sum("job_count").over(
                company_window.rangeBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumns(
            {
                "is_entry": F.lag("month_no").over(domain_window).isNull(),
                "follow_up_jobs": F.zeroifnull(
                    F.sum("job_count").over(
                        domain_window.rangeBetween(1, FOLLOW_UP_MONTHS)
                    )
                ),
            }
        )
        .filter("is_entry AND earlier_jobs > 0")
        .withColumnsRenamed({"year_month": "entry_month", "job_count": "entry_jobs"})
        .select(
            "company_clean",
            "capability_domain",
            "entry_month",
            "earlier_jobs",
            "entry_jobs",
            "follow_up_jobs",
        )
    )


def company_specialization(gold: DataFrame) -> DataFrame:
    """Divide each company's quarterly domain share by the market's; above 1 means more specialized than the market."""
    quarterly = (
        with_month_index(gold)
        .groupBy(
            "company_clean",
            "capability_domain",
            format_quarter("year_month").alias("year_quarter"),
        )
        .agg(F.sum("job_count").alias("jobs"))
    )
    market_shares = (
        quarterly.groupBy("capability_domain", "year_quarter")
        .agg(F.sum("jobs").alias("jobs"))
        .select(
            "capability_domain",
            "year_quarter",
            share_of_group("jobs", "year_quarter").alias("market_share"),
        )
    )
    company_shares = quarterly.withColumn(
        "company_share", share_of_group("jobs", "company_clean", "year_quarter")
    )
    joined = join_null_safe(
        company_shares, market_shares, ["capability_domain", "year_quarter"]
    )
    return joined.withColumn(
        "specialization", F.col("company_share") / F.col("market_share")
    )


def domain_concentration(gold: DataFrame) -> DataFrame:
    """Compute demand concentration metrics, including the Herfindahl-Hirschman index, per domain and month.

    Companies are pre-aggregated by posting count, so the window runs over the few distinct counts in a domain and
    month rather than over every company.
    """
    keys = ["capability_domain", "year_month"]
    job_count = F.col("job_count")
    companies = F.col("companies")
    bucket_jobs = job_count * companies
    market_window = Window.partitionBy(*keys)
    cumulative_window = market_window.orderBy(job_count.desc())
    histogram = gold.groupBy(*keys, job_count).agg(F.count("*").alias("companies"))
    histogram = histogram.withColumns(
        {
            "total_jobs": F.sum(bucket_jobs).over(market_window),
            "larger_companies": F.sum(companies).over(cumulative_window) - companies,
            "their_jobs": F.sum(bucket_jobs).over(cumulative_window) - bucket_jobs,
        }
    )

    def clamp_to_bucket_size(companies_needed: Column) -> Column:
        return F.least(companies, F.greatest(companies_needed, F.lit(0)))

    total = F.col("total_jobs")
    companies_in_top = clamp_to_bucket_size(
        TOP_COMPANY_COUNT - F.col("larger_companies")
    )
    companies_for_half = clamp_to_bucket_size(
        F.ceil((total / 2 - F.col("their_jobs")) / job_count)
    )
    return histogram.groupBy(*keys).agg(
        F.sum(companies).alias("companies"),
        F.max(total).alias("total_jobs"),
        F.sum(companies * (job_count / total) ** 2).alias("concentration"),
        (F.sum(companies_in_top * job_count) / F.max(total)).alias("top_five_share"),
        F.sum(companies_for_half).alias("companies_for_half"),
    )


def restatements(
    old_gold: DataFrame, new_gold: DataFrame, before_month: str
) -> DataFrame:
    """Return the rows before `before_month` that late-arriving postings added or changed, with the kind of change."""

    def select_metrics(gold: DataFrame, prefix: str) -> DataFrame:
        return gold.filter(F.col("year_month") < before_month).select(
            *GRAIN,
            F.col("job_count").alias(f"{prefix}_job_count"),
            F.col("total_tech_jobs").alias(f"{prefix}_total_tech_jobs"),
            F.col("tech_intensity_rank").alias(f"{prefix}_intensity_rank"),
        )

    change_kinds = {
        "job_count": "recounted",
        "total_tech_jobs": "diluted",
        "intensity_rank": "reranked",
    }
    change = F.when(F.col("old_job_count").isNull(), "added")
    for metric, kind in change_kinds.items():
        change = change.when(F.col(f"old_{metric}") != F.col(f"new_{metric}"), kind)
    return (
        join_null_safe(
            select_metrics(new_gold, "new"),
            select_metrics(old_gold, "old"),
            GRAIN,
            "left",
        )
        .select(
            *GRAIN,
            change.alias("change_kind"),
            *(
                f"{prefix}_{metric}"
                for metric in change_kinds
                for prefix in ("old", "new")
            ),
        )
        .filter(F.col("change_kind").isNotNull())
    )

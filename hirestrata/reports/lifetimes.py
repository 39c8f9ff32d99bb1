"""Survival analysis of postings, based on when they appear in and disappear from search results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirestrata.functions.text import normalize_company_name
from hirestrata.functions.titles import classify_capability
from hirestrata.functions.values import is_nan_text
from hirestrata.operators.joins import join_null_safe
from hirestrata.schemas import TEXT, build_schema
from hirestrata.scratch import materialize
from hirestrata.sources.pages import resolve_pagination

HORIZON_DAYS = 30
# Allow for floating-point error so a survival probability of exactly 0.5 counts as reaching the median.
_MEDIAN_SURVIVAL_THRESHOLD = 0.500000001
_GROUP_KEY = ("company_clean", "capability_domain")


def posting_lifetimes(pages: DataFrame) -> DataFrame:
    """Estimate the median listing duration in days and the 30-day survival rate per company and domain.

    These are Kaplan-Meier estimates: postings that are still listed are right-censored at their last observation.
    Excluding them would bias durations downward. Each window partition holds one row per distinct duration.
    """
    duration_counts = (
        compute_listing_durations(pages)
        .groupBy(*_GROUP_KEY, "days")
        .agg(F.count("*").alias("postings"), F.count_if("closed").alias("closed"))
    )
    at_risk = F.sum("postings").over(
        Window.partitionBy(*_GROUP_KEY).orderBy(F.desc("days"))
    )
    conditional_survival = duration_counts.withColumn(
        "staying", 1 - F.col("closed") / at_risk
    )
    survival_curves = conditional_survival.withColumn(
        "listed",
        F.product("staying").over(Window.partitionBy(*_GROUP_KEY).orderBy("days")),
    )
    return survival_curves.groupBy(*_GROUP_KEY).agg(
        F.sum("postings").alias("postings"),
        F.sum("closed").alias("closed_postings"),
        F.min(
            F.when(F.col("listed") < _MEDIAN_SURVIVAL_THRESHOLD, F.col("days"))
        ).alias("median_days"),
        F.min(
            F.when(F.col("days") <= HORIZON_DAYS, F.col("listed")).otherwise(1.0)
        ).alias("listed_after_30_days"),
    )


def compute_listing_durations(pages: DataFrame) -> DataFrame:
    """Return each searched name's postings with the `days` from first observation until they `closed` or were last seen.

    Only searches that reached an empty page are included, since a truncated search makes postings look closed. A
    posting closes on the name's next search date after its last observation. Postings seen on a name's first search
    date are excluded because their start date is unknown.
    """
    complete_searches = resolve_pagination(
        pages, build_schema(id=TEXT, title=TEXT)
    ).filter("stop_reason = 'empty'")
    searches = materialize(
        complete_searches.selectExpr(
            "company_name_searched AS name",
            "date(started_at) AS day",
            "run_id",
            "flatten(used.results) AS found",
        )
    )
    company_window = Window.partitionBy("name").orderBy("day")
    search_dates = searches.select("name", "day").distinct()
    search_dates = search_dates.withColumns(
        {
            "next_day": F.lead("day").over(company_window),
            "first_day": F.min("day").over(company_window),
        }
    )
    postings = (
        searches.selectExpr(
            "name", "day", "run_id", "posexplode(found) AS (place, entry)"
        )
        .filter(F.isnotnull("entry.id") & ~is_nan_text("entry.id"))
        .groupBy("name", "entry.id")
        .agg(
            F.min(F.struct("day", "run_id", "place", "entry.title")).alias("first"),
            F.max("day").alias("day"),
        )
    )
    with_known_start = join_null_safe(postings, search_dates, ["name", "day"]).filter(
        "first.day > first_day"
    )
    return with_known_start.withColumn("title_clean", F.lower("first.title")).select(
        normalize_company_name("name").alias("company_clean"),
        classify_capability("title_clean").alias("capability_domain"),
        F.datediff(F.coalesce("next_day", "day"), "first.day").alias("days"),
        F.isnotnull("next_day").alias("closed"),
    )

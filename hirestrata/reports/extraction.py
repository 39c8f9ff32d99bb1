"""Extraction reports: search results, coverage and ingestion metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirestrata.functions.values import is_nan_text
from hirestrata.operators.dedup import keep_first
from hirestrata.operators.joins import join_null_safe
from hirestrata.operators.overlap import count_shared_items
from hirestrata.operators.ranking import global_top_n
from hirestrata.plans.bronze import (
    get_first_observations,
    filter_new_observations,
    deduplicate_tracked_companies,
    locate_tracked_postings,
)
from hirestrata.scratch import materialize
from hirestrata.sources.pages import (
    ID_ONLY_SCHEMA,
    PAGE_KEY,
    SEARCH_KEY,
    resolve_pagination,
    parse_pages,
)

SEARCHED_NAME_COLUMN = "company_name_searched"


def paging_cutoff(pages: DataFrame) -> DataFrame:
    """Return the number of pages and postings used from each search, and why pagination stopped."""
    return resolve_pagination(pages, ID_ONLY_SCHEMA).select(
        *SEARCH_KEY,
        F.array_size("used").alias("pages_used"),
        F.array_size(F.flatten("used.results")).cast("long").alias("postings"),
        "stop_reason",
    )


def searches_to_retry(pages: DataFrame, tracked: DataFrame) -> DataFrame:
    """Return the tracked names to retry: those whose latest search was interrupted or that were never searched.

    An interrupted search silently omits its remaining pages from Bronze, which looks like a drop in hiring.
    """
    is_complete = F.col("stop_reason").isin("empty", "limit")
    latest_searches = (
        paging_cutoff(pages)
        .groupBy(F.col(SEARCHED_NAME_COLUMN).alias("company_name"))
        .agg(
            F.max_by("stop_reason", "run_id").alias("stop_reason"),
            F.max("run_id").alias("last_run_id"),
            F.max(F.when(is_complete, F.col("run_id"))).alias("last_whole_run_id"),
        )
    )
    companies = deduplicate_tracked_companies(tracked).join(
        latest_searches, "company_name", "left"
    )
    return companies.fillna({"stop_reason": "unsearched"}).filter(~is_complete)


def ingest_run_metrics(
    pages: DataFrame, tracked: DataFrame, bronze: DataFrame
) -> DataFrame:
    """Count the fetched, duplicate, skipped and loaded postings per run when ingesting `pages` into `bronze`."""
    fetched = materialize(
        locate_tracked_postings(pages, tracked).select(
            *PAGE_KEY, "result_no", "company_seq", "job_id"
        )
    )
    observations = get_first_observations(fetched)
    stage_counts = (
        fetched.groupBy("run_id").agg(F.count("*").alias("fetched")),
        observations.groupBy("run_id").agg(
            F.count("*").alias("kept"),
            F.count_distinct(SEARCHED_NAME_COLUMN).alias("companies"),
        ),
        filter_new_observations(observations, bronze)
        .groupBy("run_id")
        .agg(F.count("*").alias("loaded")),
    )
    runs = pages.select("run_id").distinct()
    for counts in stage_counts:
        runs = runs.join(counts, "run_id", "left")
    return runs.fillna(0).selectExpr(
        "run_id",
        "fetched",
        "fetched - kept AS repeats",
        "kept - loaded AS skipped",
        "loaded",
        "companies AS companies_covered",
    )


def extraction_profile(batch: DataFrame, count: int = 10) -> DataFrame:
    """Return the most frequent job categories in a flat extraction batch and the number of companies it covers."""
    deduplicated = keep_first(batch, ["job_id"], ["fetch_seq"])
    posting_counts = materialize(
        deduplicated.groupBy(SEARCHED_NAME_COLUMN, "category").agg(
            F.count("*").alias("postings")
        )
    )
    category_counts = (
        posting_counts.filter("category IS NOT NULL")
        .groupBy("category")
        .agg(F.sum("postings").alias("postings"))
    )
    company_count = posting_counts.agg(F.count_distinct(SEARCHED_NAME_COLUMN)).scalar()
    return global_top_n(
        category_counts, [F.desc("postings"), "category"], count, "category_rank"
    ).select(
        "category_rank",
        "category",
        "postings",
        company_count.alias("companies_covered"),
    )


def tracked_company_coverage(tracked: DataFrame, bronze: DataFrame) -> DataFrame:
    """Compare tracked names with Bronze, labeling each 'covered', 'silent' (no rows) or 'untracked' (Bronze only)."""
    bronze_stats = bronze.groupBy(
        F.col(SEARCHED_NAME_COLUMN).alias("company_name")
    ).agg(
        F.count_distinct("job_id").alias("postings"),
        F.max("extracted_at").alias("last_extracted_at"),
    )
    coverage = (
        F.when(F.isnull("company_seq"), "untracked")
        .when(F.isnull("postings"), "silent")
        .otherwise("covered")
    )
    companies = deduplicate_tracked_companies(tracked).join(
        bronze_stats, "company_name", "full"
    )
    return companies.withColumn("coverage", coverage).fillna(0, ["postings"])


def listing_churn(pages: DataFrame) -> DataFrame:
    """Count each company's listed, opened and closed postings between successive dates with a complete search.

    Only searches that reached an empty page are included, since a truncated search would make postings look closed.
    """
    complete_searches = resolve_pagination(pages, ID_ONLY_SCHEMA).filter(
        F.col("stop_reason") == "empty"
    )
    # Preserve a search with no results as one row with a null ID.
    listings = complete_searches.select(
        SEARCHED_NAME_COLUMN,
        F.to_date("started_at").alias("fetch_date"),
        F.explode_outer(F.flatten("used.results")["id"]).alias("job_id"),
    ).distinct()
    last_listed = F.lag("fetch_date").over(
        Window.partitionBy(SEARCHED_NAME_COLUMN, "job_id").orderBy("fetch_date")
    )
    daily_counts = (
        listings.withColumn("last_listed", last_listed)
        .groupBy(SEARCHED_NAME_COLUMN, "fetch_date", "last_listed")
        .agg(F.count("job_id").alias("ids"))
        .groupBy(SEARCHED_NAME_COLUMN, "fetch_date")
        .agg(
            F.sum("ids").alias("listed"),
            F.max(F.struct("last_listed", "ids")).alias("most_recent"),
        )
    )
    company_window = Window.partitionBy(SEARCHED_NAME_COLUMN).orderBy("fetch_date")
    previous_date = F.lag("fetch_date").over(company_window)
    retained_count = F.when(
        F.col("most_recent.last_listed") == previous_date, F.col("most_recent.ids")
    ).when(previous_date.isNotNull(), 0)
    return daily_counts.select(
        SEARCHED_NAME_COLUMN,
        "fetch_date",
        previous_date.alias("previous_date"),
        "listed",
        (F.col("listed") - retained_count).alias("opened"),
        (F.lag("listed").over(company_window) - retained_count).alias("closed"),
    )


def search_overlap(pages: DataFrame) -> DataFrame:
    """Find pairs of searched names that share postings, where attribution depends only on search list order."""
    results = parse_pages(pages, ID_ONLY_SCHEMA).select(
        SEARCHED_NAME_COLUMN, F.explode("results.id").alias("job_id")
    )
    company_postings = materialize(
        results.filter(F.col("job_id").isNotNull() & ~is_nan_text("job_id")).distinct()
    )
    posting_counts = company_postings.groupBy(SEARCHED_NAME_COLUMN).count()
    pairs = count_shared_items(company_postings, SEARCHED_NAME_COLUMN, "job_id").toDF(
        "name_a", "name_b", "shared_postings"
    )
    for side in "ab":
        pairs = join_null_safe(
            pairs,
            posting_counts.toDF(f"name_{side}", f"postings_{side}"),
            [f"name_{side}"],
        )
    return pairs.withColumn(
        "overlap",
        F.expr("shared_postings / (postings_a + postings_b - shared_postings)"),
    )

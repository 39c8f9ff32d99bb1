"""Append-only Bronze ingestion: each fetched posting is stored once and never updated."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirestrata.functions.times import parse_iso_time
from hirestrata.functions.values import is_nan_text, nullify_nan
from hirestrata.operators.dedup import filter_new_rows, keep_first
from hirestrata.operators.joins import join_null_safe, keys_fit_broadcast
from hirestrata.schemas import (
    BATCH_SCHEMA,
    BRONZE_SCHEMA,
    PAGE_SCHEMA,
    TEXT,
    build_schema,
    require_schema,
)
from hirestrata.scratch import cached, materialize
from hirestrata.sources.lakehouse import Lakehouse
from hirestrata.sources.pages import (
    ID_ONLY_SCHEMA,
    PAGE_KEY,
    flatten,
    resolve_pagination,
    has_page_key,
    is_unreadable,
    parse_pages,
    explode_used_pages,
    with_entry_counts,
)
from hirestrata.sources.tables import (
    LOAD_ID,
    LoadConflictError,
    Table,
    compute_fingerprint,
)

log = logging.getLogger(__name__)

QUARANTINED_PAGE_SCHEMA = build_schema(PAGE_SCHEMA, page_state=TEXT, damaged_in=TEXT)
HISTORY_LOAD_ID = "history"


@dataclass(frozen=True)
class LoadReport:
    """Counts of distinct input postings that were appended, or skipped because they were already in Bronze."""

    loaded: int
    skipped: int


def deduplicate_tracked_companies(tracked: DataFrame) -> DataFrame:
    """Return one row per tracked company name, with its lowest `company_seq`."""
    return tracked.groupBy("company_name").agg(
        F.min("company_seq").alias("company_seq")
    )


def locate_tracked_postings(pages: DataFrame, tracked: DataFrame) -> DataFrame:
    """Return the id, position and `company_seq` of each posting on the used pages of tracked company searches."""
    companies = deduplicate_tracked_companies(tracked).withColumnRenamed(
        "company_name", "company_name_searched"
    )
    searches = join_null_safe(
        resolve_pagination(pages, ID_ONLY_SCHEMA), companies, ["company_name_searched"]
    )
    entries = explode_used_pages(searches).selectExpr(
        "*", "posexplode(results.id) AS (position, job_id)"
    )
    location_exprs = "fetched_at AS extracted_at", "position + 1 AS result_no"
    return entries.selectExpr(*PAGE_KEY, *location_exprs, "job_id", "company_seq")


def get_first_observations(postings: DataFrame) -> DataFrame:
    """Keep the first observation of each id per run, preferring the company that is listed first."""
    return keep_first(
        postings, ["run_id", "job_id"], ["company_seq", "page_no", "result_no"]
    )


def filter_new_observations(observations: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return, in a single pass, the first observations that loading the runs sequentially would append.

    A new id is loaded by the earliest run that contains it. Rows without an id are always treated as new.
    """
    has_id = F.col("job_id").isNotNull() & ~is_nan_text("job_id")
    new_df = keep_first(
        filter_new_rows(observations.filter(has_id), bronze, "job_id"),
        ["job_id"],
        ["run_id"],
    )
    return new_df.unionByName(observations.filter(~has_id))


def parse_observed_postings(pages: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the full, cleaned postings for the cached `observations`, parsing only the pages that contain them."""

    def build_join_key(time_col: str) -> Column:
        return F.expr(
            f"concat_ws('/', run_id, page_no, string({time_col}), company_name_searched) AS page"
        )

    targets = observations.select(build_join_key("extracted_at"), "result_no")
    join_hint = "broadcast" if keys_fit_broadcast(targets, "page") else "merge"
    targets = (
        targets.groupBy("page")
        .agg(F.collect_list("result_no").alias("wanted"))
        .hint(join_hint)
    )
    matched_pages = pages.select("*", build_join_key("fetched_at")).join(
        targets, "page"
    )
    postings = flatten(parse_pages(matched_pages), "wanted").filter(
        "array_contains(wanted, result_no)"
    )
    return nullify_nan(
        keep_first(postings, [*PAGE_KEY, "result_no"], ["job_id"]).select(
            *BRONZE_SCHEMA.names
        )
    )


def clean_batch(batch: DataFrame) -> DataFrame:
    """Convert a flat extract to Bronze types, keeping the first fetch of each id and setting missing values to null."""
    deduped = keep_first(
        require_schema(batch, BATCH_SCHEMA), ["job_id"], ["fetch_seq"]
    ).drop("fetch_seq")
    return nullify_nan(deduped.withColumn("created", parse_iso_time("created")))


def adopt_history(
    lake: Lakehouse, history: str, load_id: str = HISTORY_LOAD_ID
) -> None:
    """Register Parquet files of historical postings as a Bronze load, without modifying or copying them."""
    lake.bronze.adopt(history, load_id)


def ingest(
    lake: Lakehouse, pages: DataFrame, tracked: DataFrame, load_id: str
) -> LoadReport:
    """Append new postings from landed responses to Bronze. A bad page ends its search without failing the job.

    Pagination, deduplication and the lookup against Bronze use ids alone, so only new postings are fully parsed.
    They are shuffled once, which drops duplicate pages and distributes the rest evenly across output files. See
    `append_new_postings` for what happens when a `load_id` is reused.
    """
    with cached(
        get_first_observations(locate_tracked_postings(pages, tracked))
    ) as observations:
        fingerprint = compute_fingerprint(observations.drop("company_seq"))
        if load_id in lake.bronze.loads():
            return _get_completed_load_report(lake, load_id, fingerprint)
        with cached(
            filter_new_observations(observations, lake.bronze.read())
        ) as new_df:
            return _append(
                lake,
                parse_observed_postings(pages, new_df),
                new_df.count(),
                load_id,
                fingerprint,
                rebalance=False,
            )


def load_batch(lake: Lakehouse, batch: DataFrame, load_id: str) -> LoadReport:
    """Clean a flat extract and append the postings that are not yet in Bronze."""
    return append_new_postings(lake, clean_batch(batch), load_id)


def append_new_postings(
    lake: Lakehouse, postings: DataFrame, load_id: str
) -> LoadReport:
    """Append the cleaned, deduplicated `postings` whose id is null or not yet in Bronze.

    Loads are idempotent: rerunning a completed load appends nothing and returns the original counts. Reusing its
    `load_id` for different postings raises `LoadConflictError`.
    """
    with cached(postings.select(*BRONZE_SCHEMA.names)) as postings:
        fingerprint = compute_fingerprint(postings)
        if load_id in lake.bronze.loads():
            return _get_completed_load_report(lake, load_id, fingerprint)
        with cached(
            filter_new_rows(postings, lake.bronze.read(), "job_id").select(
                *BRONZE_SCHEMA.names
            )
        ) as new_df:
            return _append(
                lake, new_df, new_df.count(), load_id, fingerprint, rebalance=True
            )


def page_quarantine(lake: Lakehouse) -> Table:
    """Return the quarantine table with the raw text of failed or malformed responses and corrupt landing records."""
    return lake.table("bronze", "page_quarantine", QUARANTINED_PAGE_SCHEMA, [LOAD_ID])


def quarantine_pages(lake: Lakehouse, parsed_pages: DataFrame, load_id: str) -> None:
    """Write unreadable responses to the quarantine table so they can be inspected and refetched."""
    unreadable = parsed_pages.filter(is_unreadable()).to(QUARANTINED_PAGE_SCHEMA)
    unreadable = unreadable.withColumn(
        "page_state", F.when(has_page_key(), F.col("page_state")).otherwise("damaged")
    )
    corrupt_record_key = F.when(~has_page_key(), F.struct("damaged_in", "body"))
    page_quarantine(lake).append(
        keep_first(unreadable, [*PAGE_KEY, corrupt_record_key], ["fetched_at"]), load_id
    )


def inspect_pages(lake: Lakehouse, pages: DataFrame, load_id: str) -> DataFrame:
    """Quarantine unreadable responses and return each page's state, posting count and missing id count.

    Response bodies are parsed once, and only the unreadable ones are retained afterwards.
    """
    counted = with_entry_counts(parse_pages(pages, ID_ONLY_SCHEMA))
    inspected = materialize(
        counted.withColumn("body", F.when(is_unreadable(), F.col("body")))
    )
    quarantine_pages(lake, inspected, load_id)
    return (
        inspected.filter(has_page_key())
        .select(*PAGE_KEY, "page_state", "postings", "missing_ids")
        .distinct()
    )


def _append(
    lake: Lakehouse,
    df: DataFrame,
    loaded: int,
    load_id: str,
    offered: list,
    rebalance: bool,
) -> LoadReport:
    report = LoadReport(loaded, offered[0] - loaded)
    if loaded:
        lake.bronze.append(
            df, load_id, rebalance=rebalance, offered=offered, report=asdict(report)
        )
    log.info("Bronze load %s: %s", load_id, report)
    return report


def _get_completed_load_report(
    lake: Lakehouse, load_id: str, offered: list
) -> LoadReport:
    load_metadata = lake.bronze.note(load_id)
    if load_metadata.get("offered") != offered:
        raise LoadConflictError(lake.bronze, load_id)
    log.info("Bronze load %s was finished before; nothing is appended again.", load_id)
    return LoadReport(**load_metadata["report"])

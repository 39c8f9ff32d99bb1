"""The latest version of each posting. Bronze skips existing ids, so updates are upserted here instead."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirestrata.functions.times import format_year_month
from hirestrata.operators.dedup import keep_first
from hirestrata.operators.joins import semi_join_on_key, anti_join_on_key
from hirestrata.plans.bronze import clean_batch
from hirestrata.schemas import BRONZE_SCHEMA, TEXT, build_schema
from hirestrata.scratch import cached
from hirestrata.sources.lakehouse import Lakehouse
from hirestrata.sources.tables import Table, isin_null_safe

LATEST_SCHEMA = build_schema(
    BRONZE_SCHEMA, last_change=TEXT, merge_id=TEXT, first_seen=TEXT
)


def latest_table(lake: Lakehouse) -> Table:
    """Return the latest-postings table, partitioned by the month in which each id was first seen.

    That month never changes, so an update never moves a row between partitions. Most updates affect recent
    postings, so a merge leaves most historical partitions untouched.
    """
    return lake.table("silver", "latest_postings", LATEST_SCHEMA, ["first_seen"])


def start_from(lake: Lakehouse, bronze: DataFrame) -> None:
    """Initialize the table with the latest record for each id in `bronze`."""
    latest = keep_first(
        bronze.filter(F.col("job_id").isNotNull()), ["job_id"], [F.desc("extracted_at")]
    )
    null_string = F.lit(None).cast(TEXT)
    audit_columns = {
        "last_change": null_string,
        "merge_id": null_string,
        "first_seen": format_year_month("extracted_at"),
    }
    latest_table(lake).replace_all(
        latest.withColumns(audit_columns).select(*LATEST_SCHEMA.names)
    )


def merge_batch(lake: Lakehouse, batch: DataFrame, merge_id: str) -> None:
    """Clean a flat batch of postings and upsert it into the latest-postings table."""
    upsert_postings(lake, clean_batch(batch), merge_id)


def upsert_postings(lake: Lakehouse, postings: DataFrame, merge_id: str) -> None:
    """Insert new ids and update existing ones if `extracted_at` is strictly later. Input ids must be unique."""
    table = latest_table(lake)
    with cached(postings.filter(F.col("job_id").isNotNull())) as source:
        target_versions = table.read().select(
            "job_id", F.col("extracted_at").alias("stored_at"), "first_seen"
        )
        is_new = F.col("stored_at").isNull()
        audit_columns = {
            "last_change": F.when(is_new, "inserted").otherwise("updated"),
            "merge_id": F.lit(merge_id),
            "first_seen": F.coalesce("first_seen", format_year_month("extracted_at")),
        }
        upserts = (
            source.join(
                semi_join_on_key(target_versions, source, "job_id"), "job_id", "left"
            )
            .filter(is_new | (F.col("extracted_at") > F.col("stored_at")))
            .withColumns(audit_columns)
        )
        with cached(upserts.select(*LATEST_SCHEMA.names)) as changes:
            months = [
                row.first_seen
                for row in changes.select("first_seen").distinct().collect()
            ]
            if months:
                unchanged = anti_join_on_key(
                    table.read().filter(isin_null_safe("first_seen", months)),
                    changes,
                    "job_id",
                )
                table.replace_partitions(unchanged.unionByName(changes))


def with_merge_outcomes(lake: Lakehouse, merge_id: str) -> DataFrame:
    """Return each posting with its outcome in the merge `merge_id`: 'inserted', 'updated' or 'kept'."""
    outcome = F.when(F.col("merge_id") == merge_id, F.col("last_change")).otherwise(
        "kept"
    )
    return (
        latest_table(lake).read().select(*BRONZE_SCHEMA.names, outcome.alias("outcome"))
    )

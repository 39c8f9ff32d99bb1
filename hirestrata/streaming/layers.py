"""Streaming updates to the Bronze, Silver and Gold layers.

Deduplication looks up existing rows in the tables instead of using streaming state, so a stream can take over from
the batch jobs and late rows are never dropped. See `deliveries.start` for `every`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirestrata.functions.titles import has_usable_title
from hirestrata.functions.values import nullify_nan
from hirestrata.operators.dedup import keep_first
from hirestrata.operators.joins import (
    join_null_safe,
    semi_join_on_key,
    anti_join_on_key,
)
from hirestrata.plans import bronze, gold, silver
from hirestrata.schemas import BRONZE_SCHEMA, BOOLEAN, TEXT, UTC_TIMESTAMP, build_schema
from hirestrata.scratch import cached, staging
from hirestrata.sources.lakehouse import Lakehouse
from hirestrata.sources.pages import PAGE_KEY, flatten, is_unreadable, parse_pages
from hirestrata.sources.tables import LOAD_ID, Table
from hirestrata.streaming import deliveries

# Tracks earliest records whose effect cannot be inferred from Silver alone: those with an unusable title, which
# suppress later duplicates of their ID, and those that replaced an existing row.
_CORRECTION = build_schema(
    job_id=TEXT,
    extracted_at=UTC_TIMESTAMP,
    blocks=BOOLEAN,
    stored_load=TEXT,
    stored_month=TEXT,
)


def start_bronze(
    lake: Lakehouse, pages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Stream new, deduplicated postings into Bronze, quarantining unreadable pages and rows without an ID."""

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        with staging(lake.spark) as stage:
            # Parsed pages are much larger than their files. Staging compresses them and re-splits them across tasks.
            parsed_df = stage(
                parse_pages(batch_df).withColumn(
                    "body", F.when(is_unreadable(), F.col("body"))
                )
            )
            postings = nullify_nan(flatten(parsed_df))
            has_id = F.col("job_id").isNotNull()
            bronze.quarantine_pages(lake, parsed_df, load_id)
            get_missing_id_table(lake).append(
                postings.filter(~has_id).select(*BRONZE_SCHEMA.names), load_id
            )
            deduped_df = keep_first(
                postings.filter(has_id),
                ["job_id"],
                ["extracted_at", *PAGE_KEY, "result_no"],
            )
            bronze.append_new_postings(lake, deduped_df, load_id)

    return deliveries.start(lake, "bronze", pages, write_batch, every)


def get_missing_id_table(lake: Lakehouse) -> Table:
    """Return the quarantine table for streamed postings that have no ID and so cannot be deduplicated."""
    return lake.table("bronze", "unidentified_postings", BRONZE_SCHEMA, [LOAD_ID])


def start_silver(
    lake: Lakehouse, postings: DataFrame | None = None, every: str | None = None
) -> StreamingQuery:
    """Incrementally update Silver to match a full rebuild of all streamed Bronze rows, regardless of arrival order.

    If `postings` is omitted, consume the committed loads of the lakehouse's own Bronze table.
    """
    return _start_bronze_consumer(
        lake,
        "silver",
        postings,
        lambda df, load_id: upsert_silver(lake, df, load_id),
        every,
    )


def start_gold(
    lake: Lakehouse, postings: DataFrame | None = None, every: str | None = None
) -> StreamingQuery:
    """Like `start_silver`, but also refresh the Gold months whose Silver rows changed in each micro-batch."""

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        gold.refresh_months(lake, upsert_silver(lake, batch_df, load_id))

    return _start_bronze_consumer(lake, "gold", postings, write_batch, every)


def upsert_silver(
    lake: Lakehouse, batch_df: DataFrame, load_id: str
) -> set[gold.Month]:
    """Upsert Bronze rows into Silver, keeping the earliest record per ID, and return the changed months.

    New IDs are appended. Only partitions in which an earlier record replaces an existing row are rewritten, in the
    same commit. The call is idempotent: repeating a load changes nothing and returns the same months.
    """
    if load_id not in lake.silver.loads():
        corrections = lake.table("silver", "stream_corrections", _CORRECTION, [LOAD_ID])
        batch_df = batch_df.filter(~silver.is_withdrawn(lake))
        with cached(
            _get_earliest_records(lake, corrections, batch_df, load_id)
        ) as earliest_df:
            corrections_df = earliest_df.withColumn(
                "blocks", ~has_usable_title()
            ).filter("blocks OR stored_load IS NOT NULL")
            corrections.replace_partitions(
                corrections_df.select(*_CORRECTION.names, F.lit(load_id).alias(LOAD_ID))
            )
            updates_df = earliest_df.filter("stored_load IS NOT NULL")
            affected_partitions = list(
                map(
                    tuple,
                    updates_df.select("stored_load", "stored_month")
                    .distinct()
                    .collect(),
                )
            )
            output_df = silver.with_processed_at(
                silver.label(earliest_df.select(*BRONZE_SCHEMA.names))
            ).withColumn(LOAD_ID, F.lit(load_id))
            months = {
                month
                for *_, month in affected_partitions
                + output_df.select("year_month").distinct().collect()
            }
            if affected_partitions:
                unchanged_df = anti_join_on_key(
                    lake.silver.read_partitions(affected_partitions),
                    updates_df,
                    "job_id",
                )
                output_df = output_df.unionByName(
                    unchanged_df, allowMissingColumns=True
                )
            lake.silver.replace_partitions(
                output_df,
                also_empty=affected_partitions,
                notes={load_id: {"months": list(months)}},
            )
    return set(lake.silver.note(load_id)["months"])


def _start_bronze_consumer(
    lake: Lakehouse,
    name: str,
    postings: DataFrame | None,
    write_batch: Callable[[DataFrame, str], object],
    every: str | None,
) -> StreamingQuery:
    if postings is not None:
        return deliveries.start(lake, name, postings, write_batch, every)

    def process_committed_loads(folders_df: DataFrame, load_id: str) -> None:
        folders = [row.folder for row in folders_df.collect()]
        if folders:
            write_batch(
                lake.spark.read.schema(BRONZE_SCHEMA).parquet(
                    *folders, recursiveFileLookup=True
                ),
                load_id,
            )

    return deliveries.start(
        lake,
        f"{name}-from-bronze",
        lake.bronze.stream_folders(),
        process_committed_loads,
        every,
    )


def _get_earliest_records(
    lake: Lakehouse, corrections: Table, batch_df: DataFrame, load_id: str
) -> DataFrame:
    """Return the batch rows that are the earliest so far for their ID, with the partition of any row they replace."""
    deduped_df = silver.deduplicate_postings(batch_df)
    if not lake.silver.partitions() and not corrections.partitions():
        return deduped_df.withColumns(
            dict.fromkeys(["stored_load", "stored_month"], F.lit(None).cast(TEXT))
        )
    silver_df = lake.silver.read().selectExpr(
        "job_id",
        "extracted_at AS known_at",
        f"{LOAD_ID} AS stored_load",
        "year_month AS stored_month",
    )
    blocked_df = corrections.read().filter(
        F.col("blocks") & (F.col(LOAD_ID) != load_id)
    )
    seen_df = silver_df.unionByName(
        blocked_df.selectExpr("job_id", "extracted_at AS known_at"),
        allowMissingColumns=True,
    )
    earliest_seen_df = keep_first(
        semi_join_on_key(seen_df, batch_df, "job_id"), ["job_id"], ["known_at"]
    )
    joined_df = join_null_safe(deduped_df, earliest_seen_df, ["job_id"], "left")
    return joined_df.filter("known_at IS NULL OR extracted_at < known_at")

"""Entry points that run the batch jobs against a directory of input tables.

Each takes `(spark, data_dir)`, runs its job in a temporary lakehouse with Bronze seeded from `raw_job_postings`,
and returns the job's output. For jobs that depend on earlier runs, history is replayed up to a cutoff.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestrata.plans import (
    backfill,
    bronze,
    compaction,
    drill,
    extract,
    gold,
    latest,
    medallion,
    reclassify,
    rollout,
    silver,
    withdrawal,
)
from hirestrata.plans.trials import (
    SILVER_LABELS,
    materialize_gold_inputs,
    land_and_read_pages,
    run_number,
    derive_silver,
    create_temp_lakehouse,
)
from hirestrata.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from hirestrata.scratch import materialize
from hirestrata.sources import pages
from hirestrata.sources.inputs import input_path, read_raw_input, read_input
from hirestrata.sources.lakehouse import Lakehouse
from hirestrata.sources.tables import isin_null_safe


def flatten_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid API pages into one typed row per posting, before any cleaning."""
    return pages.flatten(
        pages.parse_pages(
            pages.deduplicate_pages(read_input(spark, data_dir, "api_pages"))
        )
    )


def read_landing_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a whole landing folder and quarantine unreadable pages; return each page's status and postings."""
    return bronze.inspect_pages(
        Lakehouse.temporary(spark), land_and_read_pages(spark, data_dir), "landing"
    )


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed responses of all tracked companies; return the rows appended to Bronze."""
    lake = create_temp_lakehouse(spark, data_dir)
    bronze.ingest(
        lake,
        land_and_read_pages(spark, data_dir),
        read_input(spark, data_dir, "tracked_companies"),
        "ingest",
    )
    return lake.bronze.read_load("ingest").select(*BRONZE_SCHEMA.names)


def bronze_load_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flat extract `posting_batch`; return the full Bronze table."""
    lake = create_temp_lakehouse(spark, data_dir)
    bronze.load_batch(lake, read_raw_input(spark, data_dir, "posting_batch"), "batch")
    return lake.bronze.read().select(*BRONZE_SCHEMA.names)


def bronze_adopt_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import historical data, load the batch and ingest the pages; return SQL row counts after each stage."""
    lake = Lakehouse.temporary(spark)
    tracked = read_input(spark, data_dir, "tracked_companies")
    stages = {
        "history": (bronze.adopt_history, input_path(data_dir, "raw_job_postings")),
        "batch": (bronze.load_batch, read_input(spark, data_dir, "posting_batch")),
        "pages": (bronze.ingest, land_and_read_pages(spark, data_dir), tracked),
    }
    count_query = f"""
        SELECT :stage AS stage, left(string(date(extracted_at)), 7) AS extracted_month, count(*) AS row_count,
            count(DISTINCT job_id) AS postings, count_if(job_id IS NULL) AS null_ids
        FROM {lake.bronze.name} GROUP BY ALL"""
    counts = []
    for stage, (job, *inputs) in stages.items():
        job(lake.reopened(), *inputs, stage)
        counts.append(materialize(spark.sql(count_query, {"stage": stage})))
    return reduce(DataFrame.union, counts)


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from all of Bronze; return the stored table."""
    lake = create_temp_lakehouse(spark, data_dir)
    silver.rebuild(lake)
    return lake.silver.read().select(*SILVER_SCHEMA.names)


def silver_incremental(
    spark: SparkSession, data_dir: str, cutoff: str = "2026-01-01"
) -> DataFrame:
    """Load Silver from Bronze as of `cutoff`, then load the remainder; return each row with its run number."""
    lake = create_temp_lakehouse(spark, data_dir)
    silver.run_incremental(lake, "at-cutoff", silver.as_of(lake.bronze.read(), cutoff))
    silver.run_incremental(lake, "now")
    return lake.silver.read().select(run_number("at-cutoff"), *SILVER_LABELS)


def silver_late_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver, load `posting_batch` and catch up; return the appended rows with a late-arrival flag."""
    lake = create_temp_lakehouse(spark, data_dir)
    silver.rebuild(lake)
    bronze.load_batch(lake, read_input(spark, data_dir, "posting_batch"), "batch")
    was_late = ~silver.extracted_after(silver.catch_up(lake, "catch-up").mark)
    return lake.silver.read_load("catch-up").select(
        *SILVER_LABELS, was_late.alias("was_late")
    )


def silver_monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill Silver in monthly loads; return the run log."""
    lake = create_temp_lakehouse(spark, data_dir)
    backfill.backfill(lake)
    return backfill.run_log(lake)


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill Silver in monthly loads and compact it; return statistics and file counts per month."""
    lake = create_temp_lakehouse(spark, data_dir)
    backfill.backfill(lake)
    # A temporary lakehouse has no concurrent readers, so replaced files need no grace period.
    return compaction.compact_silver(lake, grace_seconds=0)


def withdraw_extraction(
    spark: SparkSession,
    data_dir: str,
    start: str = "2026-02-01",
    end: str = "2026-03-01",
) -> DataFrame:
    """Build Silver and Gold, then withdraw an extraction period; return the affected postings."""
    lake = create_temp_lakehouse(spark, data_dir)
    medallion.reprocess(lake)
    return withdrawal.withdraw(lake, start, end)


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the Bronze rows excluded from Silver; return each with its rejection reason."""
    quarantine = silver.quarantine_rejects(create_temp_lakehouse(spark, data_dir))
    return quarantine.read().select(
        "job_id", "company_name_searched", "job_title", "extracted_at", "reason"
    )


def reclassify_with_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reclassify Silver postings using `title_rules`; return their labels and the ids of the applied rules."""
    relabelled = reclassify.reclassify_postings(
        derive_silver(spark, data_dir), read_input(spark, data_dir, "title_rules")
    )
    return relabelled.select(
        "job_id",
        "capability_domain",
        "capability_rule_id",
        "seniority",
        "seniority_rule_id",
    )


def posting_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert `posting_batch` into the latest versions of Bronze's postings; return each with its merge outcome."""
    lake = Lakehouse.temporary(spark)
    latest.start_from(lake, read_input(spark, data_dir, "raw_job_postings"))
    latest.merge_batch(lake, read_input(spark, data_dir, "posting_batch"), "batch")
    return latest.with_merge_outcomes(lake, "batch")


def gold_company_tech_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store Silver, then publish Gold from it; return the stored Gold table."""
    lake = create_temp_lakehouse(spark, data_dir)
    medallion.reprocess(lake)
    return lake.gold.read()


def gold_replace_months(
    spark: SparkSession, data_dir: str, cutoff: str = "2026-01-15"
) -> DataFrame:
    """Publish Gold as of `cutoff`, then republish the months still open at that time; return the table."""
    lake = Lakehouse.temporary(spark)
    postings = materialize_gold_inputs(spark, data_dir)
    gold.publish(lake, silver.as_of(postings, cutoff))
    gold.publish(
        lake,
        postings.filter(
            F.col("year_month").isNull() | (F.col("year_month") >= cutoff[:7])
        ),
    )
    return lake.gold.read()


def gold_refresh_touched_months(
    spark: SparkSession, data_dir: str, cutoff: str = "2026-03-17"
) -> DataFrame:
    """Publish Gold as of `cutoff`, then refresh the months affected by later postings; return those months' rows."""
    lake = Lakehouse.temporary(spark)
    postings = materialize_gold_inputs(spark, data_dir)
    gold.publish(lake, silver.as_of(postings, cutoff))
    months = gold.get_affected_months(postings.filter(silver.extracted_after(cutoff)))
    gold.refresh_months(lake, months, postings)
    return lake.gold.read().filter(isin_null_safe("year_month", months))


def gold_rule_rollout(
    spark: SparkSession, data_dir: str, from_month: str = "2026-01"
) -> DataFrame:
    """Publish Gold, then republish it from `from_month` onward using `title_rules`; return the table."""
    lake = create_temp_lakehouse(spark, data_dir)
    gold.publish(lake, derive_silver(spark, data_dir))
    rollout.roll_out(lake, read_input(spark, data_dir, "title_rules"), from_month)
    return lake.gold.read()


def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Gold and refresh the dashboard extract; return the rows read back from its Parquet files."""
    lake = Lakehouse.temporary(spark)
    gold.publish(lake, derive_silver(spark, data_dir))
    return spark.read.schema(extract.EXTRACT_SCHEMA).parquet(
        extract.refresh_extract(lake)
    )


def medallion_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process historical data, then run the pipeline once on the landed responses; return the Gold table."""
    lake = create_temp_lakehouse(spark, data_dir)
    medallion.reprocess(lake)
    medallion.run(
        lake,
        land_and_read_pages(spark, data_dir),
        read_input(spark, data_dir, "tracked_companies"),
        "scheduled",
    )
    return lake.gold.read()


def medallion_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline with a simulated crash and restart in each layer; return row counts per layer and month."""
    lake = create_temp_lakehouse(spark, data_dir)
    medallion.reprocess(lake)
    tracked = read_input(spark, data_dir, "tracked_companies")
    return drill.run_with_stops(
        lake, land_and_read_pages(spark, data_dir), tracked, "scheduled"
    )


def publish_all_at_once(
    spark: SparkSession, data_dir: str, cutoff: str = "2026-01-15"
) -> DataFrame:
    """Update Silver and Gold from `cutoff`, failing each once; return the counts a reader saw in each phase."""
    lake = create_temp_lakehouse(spark, data_dir)
    silver.run_incremental(lake, "at-cutoff", silver.as_of(lake.bronze.read(), cutoff))
    gold.publish(lake)
    return drill.reprocess_with_stops(lake)

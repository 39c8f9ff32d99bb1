"""The scheduled pipeline: landed API responses to Bronze, Bronze to Silver, Silver to Gold."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirestrata.functions.times import format_year_month
from hirestrata.plans import bronze, gold, silver
from hirestrata.schemas import TEXT, build_schema
from hirestrata.sources.inputs import create_small_dataframe
from hirestrata.sources.lakehouse import LAYERS, Lakehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageReport:
    """Input and output row counts for one pipeline stage."""

    stage: str
    rows_read: int
    rows_written: int


def run(
    lake: Lakehouse, pages: DataFrame, tracked: DataFrame, run_name: str
) -> list[StageReport]:
    """Process newly landed `pages` through Bronze and Silver, then publish Gold.

    Each stage reads the previous stage's table, and an error aborts the run. To resume, call this again with the
    same pages and `run_name`. Bronze and Silver each write one load under that name and skip it once committed;
    publishing Gold is idempotent. Reusing a run name with different pages is rejected.
    """
    reports = list(iter_stages(lake, pages, tracked, run_name))
    log.info("Run %s: %s", run_name, reports)
    return reports


def iter_stages(
    lake: Lakehouse, pages: DataFrame, tracked: DataFrame, run_name: str
) -> Iterator[StageReport]:
    """Execute the stages of `run` lazily, yielding a report after each."""
    bronze_report = bronze.ingest(lake, pages, tracked, run_name)
    yield StageReport(
        "bronze", bronze_report.loaded + bronze_report.skipped, bronze_report.loaded
    )
    silver_report = silver.run_incremental(lake, run_name)
    yield StageReport("silver", silver_report.rows_read, silver_report.rows_written)
    gold_report = gold.publish(lake)
    yield StageReport("gold", gold_report.postings, gold_report.rows)


def reprocess(lake: Lakehouse) -> gold.GoldReport:
    """Rebuild Silver from all of Bronze and publish Gold from it."""
    silver.rebuild(lake)
    return gold.publish(lake)


def layer_census(lake: Lakehouse) -> DataFrame:
    """Count rows and distinct postings per layer and month. A restart must not change these counts."""
    counts = (count_layer_rows(layer, getattr(lake, layer).read()) for layer in LAYERS)
    return reduce(DataFrame.union, counts)


def count_layer_rows(layer: str, df: DataFrame) -> DataFrame:
    """Count rows and distinct postings per month in one layer's table."""
    month = format_year_month("created") if layer == "bronze" else F.col("year_month")
    posting_count = (
        F.sum("job_count") if layer == "gold" else F.count_distinct("job_id")
    )
    counts = df.groupBy(month.alias("year_month")).agg(
        F.count("*").alias("row_count"), posting_count.alias("postings")
    )
    return counts.select(F.lit(layer).alias("layer"), "*")


def unused_folders(lake: Lakehouse) -> DataFrame:
    """List folders orphaned by failed or replaced writes in all three layers, for cleanup by a retention policy."""
    folders = [
        (layer, folder)
        for layer in LAYERS
        for folder in getattr(lake, layer).unused_folders()
    ]
    return create_small_dataframe(
        lake.spark, folders, build_schema(layer=TEXT, folder=TEXT)
    )

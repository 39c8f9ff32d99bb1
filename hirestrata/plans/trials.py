"""Helpers for the predefined queries: build the layers from a directory of input tables without a persistent lakehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestrata.plans import bronze, gold, silver
from hirestrata.scratch import materialize, create_scratch_dir
from hirestrata.sources.inputs import input_path, read_input
from hirestrata.sources.lakehouse import Lakehouse
from hirestrata.sources.landing import land_pages, read_landing
from hirestrata.sources.tables import LOAD_ID

# Summary columns of a Silver row: its ID, extraction timestamp and derived columns.
SILVER_LABELS = (
    "job_id",
    "extracted_at",
    "title_clean",
    "company_clean",
    "city",
    "year_month",
    "seniority",
    "is_remote",
    "capability_domain",
)


def derive_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive Silver lazily from `raw_job_postings`, so reports benefit from column pruning."""
    return silver.transform_to_silver(read_input(spark, data_dir, "raw_job_postings"))


def gold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive Gold lazily from `raw_job_postings`."""
    return gold.compute_tech_mix(derive_silver(spark, data_dir))


def materialize_gold_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the Silver columns Gold needs, so multiple point-in-time Gold snapshots share one Bronze scan."""
    return materialize(
        derive_silver(spark, data_dir).select("extracted_at", *gold.GRAIN)
    )


def create_temp_lakehouse(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Create a temporary lakehouse with Bronze seeded from `raw_job_postings`."""
    lake = Lakehouse.temporary(spark)
    bronze.adopt_history(lake, input_path(data_dir, "raw_job_postings"))
    return lake


def land_and_read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write `api_pages` to a temporary landing directory and read the files back."""
    landing_dir = create_scratch_dir(spark, "landing")
    land_pages(read_input(spark, data_dir, "api_pages"), landing_dir)
    return read_landing(spark, landing_dir)


def run_number(first_load_id: str) -> Column:
    """Return the `run_no` column for stored Silver rows: 1 for `first_load_id` and 2 for later loads."""
    return F.when(F.col(LOAD_ID) == first_load_id, 1).otherwise(2).alias("run_no")

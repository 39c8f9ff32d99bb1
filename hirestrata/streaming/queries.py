"""Entry points that run the streaming jobs on a directory of input tables.

Each takes `(spark, data_dir)`, streams all available files of an input table into a temporary lakehouse, and
returns the resulting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestrata.plans.bronze import HISTORY_LOAD_ID
from hirestrata.plans.trials import SILVER_LABELS, create_temp_lakehouse
from hirestrata.schemas import BRONZE_SCHEMA
from hirestrata.sources.inputs import stream_input
from hirestrata.sources.lakehouse import Lakehouse
from hirestrata.sources.tables import LOAD_ID
from hirestrata.streaming import layers, monitors

MAX_BYTES_PER_TRIGGER = 256 * 1024**3


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream API responses into Bronze and return the appended rows."""
    lake = create_temp_lakehouse(spark, data_dir)
    layers.start_bronze(
        lake, _read_input_stream(spark, data_dir, "api_pages")
    ).awaitTermination()
    return (
        lake.bronze.read()
        .filter(F.col(LOAD_ID) != HISTORY_LOAD_ID)
        .select(*BRONZE_SCHEMA.names)
    )


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update Silver from streamed Bronze rows and return the table."""
    lake = Lakehouse.temporary(spark)
    layers.start_silver(
        lake, _read_input_stream(spark, data_dir, "raw_job_postings")
    ).awaitTermination()
    return lake.silver.read().select(*SILVER_LABELS)


def stream_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update Gold from streamed Bronze rows and return the table."""
    lake = Lakehouse.temporary(spark)
    layers.start_gold(
        lake, _read_input_stream(spark, data_dir, "raw_job_postings")
    ).awaitTermination()
    return lake.gold.read()


def stream_sliding_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand per capability domain over four-week windows that slide weekly."""
    lake = Lakehouse.temporary(spark)
    monitors.start_sliding_demand(
        lake, _read_input_stream(spark, data_dir, "raw_job_postings")
    ).awaitTermination()
    return monitors.sliding_demand(lake).read()


def stream_hiring_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's hiring bursts, sessionized with a one-week inactivity gap."""
    lake = Lakehouse.temporary(spark)
    monitors.start_hiring_bursts(
        lake, _read_input_stream(spark, data_dir, "raw_job_postings")
    ).awaitTermination()
    return monitors.hiring_bursts(lake)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return extraction health metrics per ten-minute window."""
    lake = Lakehouse.temporary(spark)
    monitors.start_fetch_health(
        lake, _read_input_stream(spark, data_dir, "api_pages")
    ).awaitTermination()
    return monitors.fetch_health(lake).read()


def _read_input_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_input(
        spark, data_dir, name, maxBytesPerTrigger=str(MAX_BYTES_PER_TRIGGER)
    )

"""Readers for the input tables, each stored as a Parquet file or directory under one data directory."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hirestrata import schemas

INPUT_SCHEMAS = {
    "raw_job_postings": schemas.BRONZE_SCHEMA,
    "api_pages": schemas.PAGE_SCHEMA,
    "api_page_archive": schemas.PAGE_SCHEMA,
    "posting_batch": schemas.BATCH_SCHEMA,
    "tracked_companies": schemas.TRACKED_COMPANIES_SCHEMA,
    "title_labels": schemas.TITLE_LABELS_SCHEMA,
    "title_rules": schemas.TITLE_RULES_SCHEMA,
    "skill_terms": schemas.SKILL_TERMS_SCHEMA,
}


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def read_raw_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with the schema stored in its files, for schema validation or evolution jobs."""
    return spark.read.parquet(input_path(data_dir, table_name))


def read_csv_list(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a manually maintained CSV, such as the tracked companies. Fails fast on an invalid header or value."""
    return spark.read.csv(
        path, schema, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )


def stream_input(
    spark: SparkSession, data_dir: str, table_name: str, **options: str
) -> DataFrame:
    """Read an input table as a stream with its declared schema. `options` are passed to the file source."""
    # The streaming file source rejects a single file path but accepts a glob, which matches a file or a directory.
    glob_path = input_path(data_dir, f"{{{table_name}}}")
    return (
        spark.readStream.schema(INPUT_SCHEMAS[table_name])
        .options(**options)
        .parquet(glob_path)
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a run log. Uses Arrow so that reads need no Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )

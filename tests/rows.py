"""Builders for small test inputs. All companies, postings and responses are synthetic."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hirestrata.schemas import BRONZE_SCHEMA, PAGE_SCHEMA, TRACKED_COMPANIES_SCHEMA
from hirestrata.sources.inputs import create_small_dataframe

parse_timestamp = datetime.fromisoformat


def make_df(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing dict keys become null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_values = [
        [row.get(name) for name in schema.names] if isinstance(row, dict) else row
        for row in rows
    ]
    return create_small_dataframe(spark, row_values, schema)


def make_posting(
    job_id: str | None,
    title: str | None = "Data Engineer",
    extracted: str = "2026-01-10",
    created: str | None = "2026-01-05",
    searched: str = "Acme Inc",
    **extra_fields: object,
) -> dict:
    return {
        "company_name_searched": searched,
        "job_id": job_id,
        "job_title": title,
        "created": created and parse_timestamp(created),
        "extracted_at": parse_timestamp(extracted),
        **extra_fields,
    }


def postings(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, list(rows), BRONZE_SCHEMA)


def make_page(
    body: str | list | None,
    page_no: int = 1,
    searched: str = "Acme",
    run: int = 1,
    status: int | None = 200,
) -> dict:
    """Build a landed API response row. If `body` is a list, serialize it as the JSON `results` array."""
    return {
        "run_id": run,
        "company_name_searched": searched,
        "page_no": page_no,
        "fetched_at": datetime(2026, 4, run, 6, page_no, 0, 123456),
        "http_status": status,
        "body": json.dumps({"results": body}) if isinstance(body, list) else body,
    }


def pages(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, list(rows), PAGE_SCHEMA)


def entry(
    job_id: object,
    title: str = "Data Engineer",
    created: str | None = "2026-01-05T08:00:00Z",
) -> dict:
    """Build one entry of an API response's `results` array."""
    return {"id": job_id, "title": title, "created": created}


def make_tracked_companies(spark: SparkSession, *names: str) -> DataFrame:
    return make_df(spark, list(enumerate(names)), TRACKED_COMPANIES_SCHEMA)

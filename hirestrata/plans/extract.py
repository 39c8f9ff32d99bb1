"""The dashboard extract, aggregated from Gold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirestrata.schemas import LONG, TEXT, build_schema
from hirestrata.sources.lakehouse import Lakehouse

EXTRACT_SCHEMA = build_schema(
    view_name=TEXT,
    capability_domain=TEXT,
    year_month=TEXT,
    company_clean=TEXT,
    total_jobs=LONG,
    companies=LONG,
)


def build_dashboard_views(gold: DataFrame) -> DataFrame:
    """Count jobs and companies by domain ('total'), domain and month ('trend'), and domain and company ('company')."""
    domain = "capability_domain"
    month = "year_month"
    company = "company_clean"
    view_name = (
        F.when(F.grouping(month) == 0, "trend")
        .when(F.grouping(company) == 0, "company")
        .otherwise("total")
    )
    return (
        gold.groupingSets(
            [(domain,), (domain, month), (domain, company)], domain, month, company
        )
        .agg(
            view_name.alias("view_name"),
            F.sum("job_count").alias("total_jobs"),
            F.count_distinct(company).alias("companies"),
        )
        .select(*EXTRACT_SCHEMA.names)
    )


def refresh_extract(lake: Lakehouse) -> str:
    """Overwrite the extract with views built from the Gold table and return its Parquet directory."""
    extract = lake.table("gold", "dashboard_extract", EXTRACT_SCHEMA)
    extract.replace_all(build_dashboard_views(lake.gold.read()))
    return extract.location()

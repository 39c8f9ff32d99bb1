"""Gold layer: tech hiring per company, capability domain and month, published by overwriting monthly partitions."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirestrata.functions.titles import TECH_DOMAINS, is_tech
from hirestrata.operators.ranking import with_dense_rank
from hirestrata.plans.reclassify import apply_published_labels
from hirestrata.schemas import GOLD_SCHEMA
from hirestrata.sources.lakehouse import Lakehouse
from hirestrata.sources.tables import LoadMetadata, isin_null_safe

log = logging.getLogger(__name__)

GRAIN = ("company_clean", "capability_domain", "year_month")
SHARE_DECIMALS = 4

# A 'yyyy-MM' month, or None for postings without a date.
Month = str | None


@dataclass(frozen=True)
class GoldReport:
    """Output counts and replaced months for a Gold write."""

    rows: int
    companies: int
    postings: int
    months: list[Month]


def compute_tech_mix(silver: DataFrame, weight: str = "1") -> DataFrame:
    """Count tech postings per company, domain and month, with shares and ranks. Each row counts as `weight` postings.

    The five domain counts are pivoted into one row per company and month. Totals, shares and domain ranks
    then need no window, and a skewed company or month is partially aggregated before the shuffle. Tied domains
    share a rank, so a company can have several dominant domains.
    """
    group_keys = ["company_clean", "year_month"]
    company_months = (
        silver.groupBy(*group_keys)
        .agg(
            *(
                F.expr(
                    f"sum(if(capability_domain = '{domain}', {weight}, 0)) AS {domain}"
                )
                for domain in TECH_DOMAINS
            )
        )
        .withColumn("total_tech_jobs", F.expr(" + ".join(TECH_DOMAINS)))
        .filter("total_tech_jobs > 0")
    )
    ranked = with_dense_rank(
        company_months, ["year_month"], "total_tech_jobs", "tech_intensity_rank"
    )
    domain_counts = F.map_from_arrays(F.lit(list(TECH_DOMAINS)), F.array(*TECH_DOMAINS))
    num_larger_domains = F.expr(
        " + ".join(f"int({domain} > job_count)" for domain in TECH_DOMAINS)
    )
    return (
        ranked.select(
            "*", F.explode(domain_counts).alias("capability_domain", "job_count")
        )
        .filter("job_count > 0")
        .withColumns(
            {
                "tech_share": F.round(
                    F.try_divide("job_count", "total_tech_jobs"), SHARE_DECIMALS
                ),
                "capability_rank": num_larger_domains + 1,
                "dominant_capability": num_larger_domains == 0,
            }
        )
        .select(*GOLD_SCHEMA.names)
    )


def publish(lake: Lakehouse, silver: DataFrame | None = None) -> GoldReport:
    """Compute Gold from the Silver table, or from `silver`, and overwrite the months present in the result.

    The overwrite is atomic. Other months are untouched, so an empty result is a no-op. Like every job that writes
    Gold, this applies the rolled-out rules.
    """
    return _replace_months(lake, compute_tech_mix(_select_gold_postings(lake, silver)))


def refresh_months(
    lake: Lakehouse,
    months: Iterable[Month],
    silver: DataFrame | None = None,
    load_id: str | None = None,
) -> GoldReport:
    """Recompute `months` from the Silver table, or from `silver`, reading only those months.

    A month with no remaining postings is cleared. If `load_id` is already committed, the refresh is skipped.
    """
    months = list(months)
    if not months or load_id in lake.gold.loads():
        return GoldReport(rows=0, companies=0, postings=0, months=[])
    postings = _select_gold_postings(lake, silver).filter(
        isin_null_safe("year_month", months)
    )
    return _replace_months(
        lake, compute_tech_mix(postings), months, {load_id: {}} if load_id else None
    )


def refresh_load(lake: Lakehouse, load_id: str) -> GoldReport:
    """Recompute only the months that contain tech postings from the given Silver load.

    Months in which the load's rows have been compacted also count as affected.
    """
    compacted_months = (
        lake.silver.note(load_id).get("merged_months", ())
        if load_id in lake.silver.loads()
        else ()
    )
    return refresh_months(
        lake,
        {
            *get_affected_months(
                apply_published_labels(lake, lake.silver.read_load(load_id))
            ),
            *compacted_months,
        },
    )


def get_affected_months(new_silver: DataFrame) -> list[Month]:
    """Return the months whose Gold aggregates are affected by the given Silver rows."""
    return [
        row.year_month
        for row in new_silver.filter(is_tech())
        .select("year_month")
        .distinct()
        .collect()
    ]


def _select_gold_postings(lake: Lakehouse, silver: DataFrame | None) -> DataFrame:
    """Return Gold's input postings with the rolled-out rules applied.

    Only stored rows are filtered to tech postings, as the predicate is pushed down to the Parquet reader. On rows
    not yet labelled, the filter would evaluate the labels twice.
    """
    return (
        apply_published_labels(lake, lake.silver.read()).filter(is_tech())
        if silver is None
        else apply_published_labels(lake, silver)
    )


def _replace_months(
    lake: Lakehouse,
    gold: DataFrame,
    months_to_clear: Iterable[Month] = (),
    load_metadata: LoadMetadata | None = None,
) -> GoldReport:
    replaced_partitions = lake.gold.replace_partitions(
        gold, [(month,) for month in months_to_clear], notes=load_metadata
    )
    months = [month for (month,) in replaced_partitions]
    written_rows = lake.gold.read().filter(isin_null_safe("year_month", months))
    row_count, company_count, posting_count = written_rows.agg(
        F.count("*"), F.count_distinct("company_clean"), F.sum("job_count")
    ).first()
    report = GoldReport(row_count, company_count, posting_count or 0, months)
    log.info("Gold publication: %s", report)
    return report

"""Test report behavior that the SQL parity tests cannot cover: row order, parameters and expected failures."""

from __future__ import annotations

import pytest

from hirestrata.plans import medallion, reclassify, silver
from hirestrata.plans.gold import publish
from hirestrata.plans.trials import derive_silver
from hirestrata.reports import quality, rules, serving
from hirestrata.schemas import SchemaError
from hirestrata.sources.lakehouse import Lakehouse
from tests.compare import assert_same_rows
from tests.rows import make_posting, postings

HIRING = [
    ("A", "Data Analyst", "2026-01-05", 1),
    ("A", "Security Analyst", "2026-01-05", 3),
    ("A", "Cloud Lead", None, 1),
    ("A", "Developer", "2025-12-05", 1),
    ("B", "Data Analyst", "2026-01-05", 4),
]


@pytest.fixture(scope="module")
def gold(spark):
    jobs = [job for *job, count in HIRING for _ in range(count)]
    rows = [
        make_posting(str(i), title, created=day, searched=company)
        for i, (company, title, day) in enumerate(jobs)
    ]
    lake = Lakehouse.temporary(spark)
    publish(lake, silver.transform_to_silver(postings(spark, *rows)))
    return lake.gold.read()


def test_serving_queries_return_sorted_rows(gold):
    assert serving.primary_focus(gold, "2026-01").collect() == [
        ("b", "data_ai", 4, 1.0),
        ("a", "security", 3, 0.75),
    ]
    assert serving.domain_demand(gold, "2026-01").collect() == [
        ("data_ai", 5),
        ("security", 3),
    ]
    assert serving.domain_leaders(gold, "data_ai", "2026-01").collect() == [
        ("b", 4, 1.0),
        ("a", 1, 0.25),
    ]
    assert [row[:2] for row in serving.company_focus_history(gold, "a").collect()] == [
        ("2025-12", "engineering"),
        ("2026-01", "security"),
        ("2026-01", "data_ai"),
        (None, "cloud_infra"),
    ]


def test_unknown_company_or_month_returns_no_rows(gold):
    assert serving.company_focus_history(gold, "A").isEmpty()
    assert serving.primary_focus(gold, "2030-01").isEmpty()


def test_reclassifying_with_built_in_rules_preserves_labels(spark, odd_dir):
    silver_df = derive_silver(spark, odd_dir).select(
        "title_clean", "capability_domain", "seniority"
    )
    assert_same_rows(
        reclassify.reclassify_postings(
            silver_df, reclassify.built_in_rules(spark)
        ).select(silver_df.columns),
        silver_df,
    )


def test_keyword_audit_reports_director_shadowed_by_cto(spark):
    silver_df = silver.transform_to_silver(
        postings(spark, make_posting("1", "Director"), make_posting("2", "Deputy CTO"))
    )
    audit_df = rules.keyword_audit(silver_df, reclassify.built_in_rules(spark)).filter(
        "verdict <> 'unused'"
    )
    assert_same_rows(
        audit_df.drop("rule_id"),
        [("cto", 2, 2, 1, "live"), ("director", 1, 0, 0, "shadowed")],
    )


def test_reconciliation_fails_until_late_row_reaches_gold(spark, lake):
    lake.bronze.append(
        postings(
            spark, make_posting("1"), make_posting("1"), make_posting("2", "Nurse")
        ),
        "history",
    )
    medallion.reprocess(lake)
    lake.bronze.append(
        postings(spark, make_posting("late", extracted="2026-01-06")), "late"
    )
    silver.catch_up(lake, "catch-up")
    with pytest.raises(Exception, match="The layers do not add up"):
        quality.reconcile(lake).collect()
    publish(lake)
    assert_same_rows(quality.reconcile(lake), [("2026-01", 4, 1, 3, 1, 2)])


def test_bronze_validation_rejects_missing_column(spark):
    with pytest.raises(
        SchemaError, match="created must be timestamp_ntz but is missing"
    ):
        quality.bronze_validation(postings(spark).drop("created"))

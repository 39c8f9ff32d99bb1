"""Tests for Gold aggregates, monthly partition publishing and the scheduled medallion pipeline."""

from __future__ import annotations

from hirestrata.plans import drill, extract, gold, medallion, rollout, silver
from hirestrata.plans.gold import GoldReport
from hirestrata.plans.medallion import StageReport
from hirestrata.schemas import TITLE_RULES_SCHEMA
from hirestrata.sources.lakehouse import LAYERS, Lakehouse
from hirestrata.streaming import layers
from tests.compare import assert_same_rows
from tests.faults import simulate_restart, stop_while_publishing
from tests.rows import (
    entry,
    make_df,
    make_page,
    pages,
    make_posting,
    postings,
    make_tracked_companies,
)


def make_labelled_postings(spark, *counts):
    """Build the three Silver columns that Gold reads from (company, domain, month, posting count) tuples."""
    rows = [row[:3] for row in counts for _ in range(row[3])]
    return make_df(
        spark, rows, "company_clean string, capability_domain string, year_month string"
    )


def test_tech_mix_handles_ties_nulls_and_rounding(spark):
    expected = [
        ("a", "engineering", "2026-01", 5, 11, 0.4545, 1, True, 1),
        ("a", "data_ai", "2026-01", 5, 11, 0.4545, 1, True, 1),
        ("a", "security", "2026-01", 1, 11, 0.0909, 3, False, 1),
        ("b", "engineering", "2026-01", 11, 11, 1.0, 1, True, 1),
        ("c", "networking", "2026-01", 3, 3, 1.0, 1, True, 2),
        (None, "engineering", "2026-01", 2, 2, 1.0, 1, True, 3),
        ("a", "cloud_infra", None, 157, 160, 0.9813, 1, True, 1),
        ("a", "security", None, 3, 160, 0.0188, 2, False, 1),
        ("z", "engineering", None, 1, 1, 1.0, 1, True, 2),
    ]
    non_tech_counts = [("c", "gtm", "2026-01", 50), ("d", "other", "2026-02", 1)]
    assert_same_rows(
        gold.compute_tech_mix(
            make_labelled_postings(spark, *expected, *non_tech_counts)
        ),
        expected,
    )


def test_publish_overwrites_only_affected_month_partitions(spark, lake):
    first_batch = [
        ("a", "security", "2026-01", 1),
        ("a", "security", "2026-02", 1),
        ("a", "security", None, 1),
    ]
    gold.publish(lake, make_labelled_postings(spark, *first_batch))
    second_batch = [("b", "data_ai", "2026-02", 2), ("b", "data_ai", None, 3)]
    for _ in range(2):
        assert gold.publish(
            lake, make_labelled_postings(spark, *second_batch)
        ) == GoldReport(2, 1, 5, ["2026-02", None])
    assert gold.publish(
        lake, make_labelled_postings(spark, ("a", "other", "2026-01", 1))
    ) == GoldReport(0, 0, 0, [])
    assert_same_rows(
        lake.gold.read().select(*gold.GRAIN, "job_count"),
        [first_batch[0], *second_batch],
    )


def test_refresh_months_recomputes_or_clears_only_given_months(spark, lake):
    gold.publish(
        lake,
        make_labelled_postings(
            spark,
            *(("a", "security", month, 1) for month in ("2026-01", "2026-02", None)),
        ),
    )
    updated_df = make_labelled_postings(
        spark,
        ("a", "security", "2026-01", 9),
        ("a", "other", "2026-02", 1),
        ("a", "security", None, 2),
    )
    assert set(gold.get_affected_months(updated_df)) == {"2026-01", None}
    gold.refresh_months(lake, ["2026-02", None], updated_df)
    assert_same_rows(
        lake.gold.read().select("year_month", "job_count"), [("2026-01", 1), (None, 2)]
    )


def test_refresh_load_recomputes_months_with_new_tech_postings(spark, lake):
    silver.run_incremental(
        lake,
        "first",
        postings(spark, make_posting("1"), make_posting("2", created="2025-12-01")),
    )
    new_rows = [
        make_posting("3", extracted="2026-02-01"),
        make_posting("4", "Nurse", "2026-02-01", "2025-12-01"),
    ]
    silver.run_incremental(lake, "second", postings(spark, *new_rows))
    assert gold.refresh_load(lake, "second") == GoldReport(
        rows=1, companies=1, postings=2, months=["2026-01"]
    )


def test_rollout_applies_rules_from_effective_month(spark, lake):
    history = [
        make_posting(str(day), "Retail Guard", created=day)
        for day in ("2025-12-31", "2026-01-01", None)
    ]
    lake.bronze.append(postings(spark, *history), "history")
    medallion.reprocess(lake)
    rules_df = make_df(
        spark, [(1, "capability", "GUARD", True, "security")], TITLE_RULES_SCHEMA
    )
    rollout.roll_out(lake, rules_df, "2026-01")
    assert_same_rows(
        lake.gold.read().select("year_month", "capability_domain"),
        [("2025-12", "data_ai"), (None, "data_ai"), ("2026-01", "security")],
    )

    lake = simulate_restart(lake, same_catalog=False)
    medallion.run(
        lake,
        pages(spark, make_page([entry(1, "Night Guard")])),
        make_tracked_companies(spark, "Acme"),
        "next",
    )
    assert_same_rows(
        lake.gold.read().select("year_month", "capability_domain", "job_count"),
        [("2025-12", "data_ai", 1), (None, "data_ai", 1), ("2026-01", "security", 2)],
    )


def test_all_writers_preserve_rollout_until_rollback(spark, lake):
    months = ["2025-12", "2026-01", "2026-02"]
    history = [
        make_posting(month, "Retail Guard", created=f"{month}-01") for month in months
    ]
    lake.bronze.append(postings(spark, *history), "history")
    medallion.reprocess(lake)
    for month, label in (("2026-01", "security"), ("2026-02", "networking")):
        rollout.roll_out(
            lake,
            make_df(
                spark, [(1, "capability", "guard", True, label)], TITLE_RULES_SCHEMA
            ),
            month,
        )

    def read_gold_domains():
        return [
            row.capability_domain
            for row in lake.gold.read().orderBy("year_month").collect()
        ]

    gold.publish(lake)
    gold.refresh_months(
        lake,
        layers.upsert_silver(
            lake, postings(spark, make_posting("new", "Guard")), "streamed"
        ),
    )
    assert read_gold_domains() == ["data_ai", "security", "networking"]
    rollout.roll_back(lake, "2026-02")
    assert read_gold_domains() == ["data_ai", "security", "security"]
    rollout.roll_back(lake, "2026-01")
    assert read_gold_domains() == ["data_ai"] * 3


def test_refresh_extract_overwrites_previous_extract(spark, lake):
    for company in ("gone", ' é, "x" '):
        gold.publish(
            lake,
            make_labelled_postings(
                spark, (company, "security", None, 2), ("", "security", None, 1)
            ),
        )
        extract_dir = extract.refresh_extract(lake)
    assert_same_rows(
        spark.read.parquet(extract_dir).select(
            "view_name", "company_clean", "total_jobs", "companies"
        ),
        [
            ("total", None, 3, 2),
            ("trend", None, 3, 2),
            ("company", ' é, "x" ', 2, 1),
            ("company", "", 1, 1),
        ],
    )


def test_run_retried_after_each_stage_failure_matches_uninterrupted_run(spark, lake):
    results = [
        entry("1"),
        entry("2", "QA"),
        entry("3", "Cloud Lead", None),
        entry(None, created="2026-02-01"),
    ]
    run_args = (
        pages(spark, make_page(results), make_page(results, run=2)),
        make_tracked_companies(spark, "Acme"),
        "april",
    )
    baseline_lake = Lakehouse.temporary(spark)
    assert medallion.run(baseline_lake, *run_args) == [
        StageReport("bronze", rows_read=8, rows_written=5),
        StageReport("silver", rows_read=5, rows_written=3),
        StageReport("gold", rows_read=3, rows_written=3),
    ]

    for stage, layer in enumerate(LAYERS):
        with stop_while_publishing(getattr(lake, layer)):
            medallion.run(lake, *run_args)
        assert not any(
            getattr(lake, downstream).partitions() for downstream in LAYERS[stage + 1 :]
        )
        lake = simulate_restart(lake)
    medallion.run(lake, *run_args)
    for layer in LAYERS:
        assert_same_rows(
            *(
                getattr(lakehouse, layer).read().drop("processed_at")
                for lakehouse in (lake, baseline_lake)
            )
        )


def test_recovery_drill_injects_failure_in_each_layer(spark, lake, caplog):
    with caplog.at_level("INFO", drill.__name__):
        pages_df = pages(spark, make_page([entry("1"), entry(None, created=None)]))
        layer_counts_df = drill.run_with_stops(
            lake, pages_df, make_tracked_companies(spark, "Acme"), "april"
        )
    log_messages = [
        record.getMessage()
        for record in caplog.records
        if record.name == drill.__name__
    ]
    assert log_messages == [f"Run april was stopped in {layer}." for layer in LAYERS]
    assert_same_rows(
        layer_counts_df.drop("postings"),
        [(layer, month, 1) for layer in LAYERS for month in ("2026-01", None)],
    )


def test_recovery_drill_injects_failures_on_empty_input(spark, lake, caplog):
    with caplog.at_level("INFO", drill.__name__):
        assert drill.run_with_stops(
            lake, pages(spark), make_tracked_companies(spark, "Acme"), "april"
        ).isEmpty()
    assert sum(
        "was stopped" in record.getMessage() for record in caplog.records
    ) == len(LAYERS)

"""Tests that Silver compaction and extraction withdrawal modify only the targeted data."""

from __future__ import annotations

from hirestrata.plans import compaction, gold, medallion, silver, withdrawal
from hirestrata.reports.quality import reconcile
from hirestrata.schemas import SILVER_SCHEMA
from hirestrata.sources.inputs import read_input
from hirestrata.sources.tables import LOAD_ID
from hirestrata.streaming import layers
from tests.compare import assert_same_rows, values
from tests.faults import data_files, simulate_restart, stop_while_publishing, watching
from tests.rows import parse_timestamp, make_posting, postings

FEBRUARY = "2026-02-01", "2026-03-01"
POSTING_RECORDS = [
    make_posting("untouched", extracted="2026-01-31 23:59:59", created="2025-10-01"),
    make_posting("untouched", extracted="2026-02-10", created="2025-10-01"),
    make_posting("removed", extracted="2026-02-01", created="2025-11-01"),
    make_posting(None, extracted="2026-02-02"),
    make_posting(None, "Cloud Lead", "2026-03-01", created=None),
    make_posting("recovered", "QA", "2026-02-03"),
    make_posting("recovered", extracted="2026-03-05"),
]


def run_daily(spark, lake, days):
    for day in days:
        rows = [
            make_posting("again", extracted=f"2026-01-{day}"),
            make_posting(day, extracted=f"2026-01-{day}", created=None),
        ]
        silver.run_incremental(lake, day, postings(spark, *rows))


def test_compaction_merges_small_files_and_deletes_replaced_files(spark, lake):
    silver.run_incremental(
        lake, "old", postings(spark, make_posting("old", created="2025-06-01"))
    )
    run_daily(spark, lake, ["11", "12", "13"])
    rows_before = lake.silver.read().drop(LOAD_ID).collect()
    june_path = lake.silver.location(("old", "2025-06"))
    with watching(lake.silver, spark) as row_counts:
        report_df = compaction.compact_silver(lake, grace_seconds=0)
    high_water_mark = parse_timestamp("2026-01-13")
    assert_same_rows(
        report_df,
        [
            ("2025-06", 1, 1, parse_timestamp("2026-01-10"), 1, 1),
            ("2026-01", 3, 1, high_water_mark, 3, 1),
            (None, 3, 3, high_water_mark, 3, 1),
        ],
    )
    assert_same_rows(lake.silver.read().drop(LOAD_ID), rows_before)
    files = data_files(lake.silver)
    assert (
        set(row_counts) == {7}
        and len(files) == 3
        and lake.silver.location(("old", "2025-06")) == june_path
    )
    compaction.compact_silver(lake, grace_seconds=0)
    run_daily(spark, lake, ["13"])
    assert (
        data_files(lake.silver) == files
        and silver.get_high_water_mark(lake) == high_water_mark
    )
    assert gold.refresh_load(lake, "13").postings == 6


def test_interrupted_compaction_preserves_rows_and_files_from_earlier_runs(spark, lake):
    run_daily(spark, lake, ["11", "12"])
    files = data_files(lake.silver)
    with stop_while_publishing(lake.silver):
        compaction.compact_silver(lake, grace_seconds=0)
    assert lake.silver.read().count() == 4
    lake = simulate_restart(lake)
    assert values(compaction.compact_silver(lake, grace_seconds=0), "files_after") == [
        1,
        1,
    ]
    assert files < data_files(lake.silver) and len(lake.silver.unused_folders()) == 2


def test_large_partition_compacts_into_multiple_files(spark, lake, sample_dir):
    history_df = read_input(spark, sample_dir, "raw_job_postings").filter(
        "year(created) = 2025 AND month(created) = 6"
    )
    for day in range(5, 30, 4):
        silver.run_incremental(
            lake, str(day), silver.as_of(history_df, f"2025-06-{day:02}")
        )
    total_bytes = sum(file.stat().st_size for file in data_files(lake.silver))
    (month_report,) = compaction.compact_silver(
        lake, target_bytes=total_bytes * 2 // 5
    ).collect()
    assert 1 < month_report.files_after < month_report.files_before
    files = data_files(lake.silver)
    compaction.compact_silver(lake, target_bytes=total_bytes * 2 // 5)
    assert data_files(lake.silver) == files


def test_withdrawal_recovers_from_failure_and_persists_across_later_jobs(spark, lake):
    lake.bronze.append(postings(spark, *POSTING_RECORDS), "history")
    medallion.reprocess(lake)
    october_paths = lake.silver.location(("full", "2025-10")), lake.gold.location(
        ("2025-10",)
    )
    with stop_while_publishing(lake.silver):
        withdrawal.withdraw(lake, *FEBRUARY)
    lake = simulate_restart(lake, same_catalog=False)
    expected = [
        (
            "removed",
            "removed",
            parse_timestamp("2026-02-01"),
            None,
            "acme",
            "data_ai",
            "2025-11",
        ),
        (
            None,
            "replaced",
            parse_timestamp("2026-02-02"),
            parse_timestamp("2026-03-01"),
            "acme",
            "cloud_infra",
            None,
        ),
        (
            "recovered",
            "recovered",
            None,
            parse_timestamp("2026-03-05"),
            "acme",
            "data_ai",
            "2026-01",
        ),
    ]
    assert_same_rows(withdrawal.withdraw(lake, *FEBRUARY), expected)
    files = data_files(lake.silver) | data_files(lake.gold)
    assert_same_rows(withdrawal.withdraw(lake, *FEBRUARY), expected)
    assert data_files(lake.silver) | data_files(lake.gold) == files
    assert (
        lake.silver.location(("full", "2025-10")),
        lake.gold.location(("2025-10",)),
    ) == october_paths

    remaining_df = silver.transform_to_silver(
        postings(spark, *POSTING_RECORDS).filter(~silver.extracted_within(*FEBRUARY))
    )
    assert_same_rows(lake.gold.read(), gold.compute_tech_mix(remaining_df))
    assert (
        lake.bronze.read().count() == len(POSTING_RECORDS) and reconcile(lake).collect()
    )
    silver.catch_up(lake, "catch-up")
    layers.upsert_silver(lake, postings(spark, *POSTING_RECORDS), "streamed")
    assert_same_rows(lake.silver.read().select(*SILVER_SCHEMA.names), remaining_df)
    silver.rebuild(lake)
    assert_same_rows(lake.silver.read().select(*SILVER_SCHEMA.names), remaining_df)


def test_compaction_writes_one_file_per_task(spark, lake):
    for day in ("11", "12"):
        rows = [
            make_posting(
                f"{day}-{month}",
                extracted=f"2026-01-{day}",
                created=f"2025-{month:02d}-01",
            )
            for month in range(1, 13)
        ]
        silver.run_incremental(lake, day, postings(spark, *rows))
    compaction.compact_silver(lake, grace_seconds=0)
    assert sorted(
        int(file.name.split("-")[1]) for file in data_files(lake.silver)
    ) == list(range(12))

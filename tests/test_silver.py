"""Test Silver full rebuilds, high-water mark loads, catch-up runs, backfills and latest-version upserts."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from hirestrata.plans import backfill, latest, silver
from hirestrata.schemas import SILVER_SCHEMA
from hirestrata.sources.lakehouse import Lakehouse
from hirestrata.sources.tables import LoadConflictError
from tests.compare import assert_same_rows, values
from tests.faults import (
    corrupt_files,
    data_files,
    simulate_restart,
    stop_while_publishing,
    watching,
)
from tests.rows import parse_timestamp, make_posting, postings

MIXED_POSTINGS = [
    make_posting("a", "Nurse", "2026-01-02"),
    make_posting("a", "Nurse", "2026-01-02"),
    make_posting("a", "Edited", "2026-01-03"),
    make_posting("b", "QA", "2026-01-02"),
    make_posting("b", "Repaired too late", "2026-01-03"),
    make_posting("c", "Broken clock", "2000-01-01"),
    make_posting("c", "Data Engineer", "2026-01-04", created=None),
    make_posting("d", None),
    make_posting(None, "Data Analyst", "2026-01-05"),
    make_posting(None, "Second without id", "2026-01-06"),
]


def test_rebuild_keeps_earliest_records_and_is_idempotent(spark, lake):
    lake.bronze.append(postings(spark, *MIXED_POSTINGS), "history")
    silver.run_incremental(lake, "earlier")
    report = silver.rebuild(lake)
    assert (report.rows_read, report.domains) == (10, {"data_ai": 2, "other": 1})
    assert_same_rows(
        lake.silver.read()
        .filter("processed_at IS NOT NULL")
        .select("job_id", "title_clean", "year_month"),
        [
            ("a", "nurse", "2026-01"),
            ("c", "data engineer", None),
            (None, "data analyst", "2026-01"),
        ],
    )


def test_rejected_rows_are_quarantined_with_reason(spark, lake):
    lake.bronze.append(postings(spark, *MIXED_POSTINGS), "history")
    assert_same_rows(
        silver.quarantine_rejects(lake).read().select("job_title", "reason"),
        [
            *(
                (title, "repeat")
                for title in (
                    "Nurse",
                    "Edited",
                    "Repaired too late",
                    "Second without id",
                )
            ),
            ("QA", "short_title"),
            ("Broken clock", "too_old"),
            (None, "null_title"),
        ],
    )


def test_catch_up_loads_late_rows_skipped_by_high_water_mark(spark, lake):
    lake.bronze.append(
        postings(spark, make_posting("a", extracted="2026-01-10"), make_posting(None)),
        "first",
    )
    assert silver.run_incremental(lake, "first").mark == silver.INITIAL_HIGH_WATER_MARK
    new_rows = [
        make_posting("on the mark"),
        make_posting("late", extracted="2026-01-01"),
        make_posting("new", extracted="2026-02-01"),
    ]
    lake.bronze.append(
        postings(spark, *new_rows, make_posting(None, extracted="2025-01-01")), "second"
    )
    report = silver.run_incremental(lake, "second")
    assert (report.mark, report.rows_read, report.rows_written) == (
        parse_timestamp("2026-01-10"),
        1,
        1,
    )

    assert silver.catch_up(lake, "catch-up").rows_written == 2
    files = data_files(lake.silver)
    assert silver.catch_up(lake, "catch-up-again").rows_written == 0
    assert silver.run_incremental(lake, "third").rows_written == 0
    assert data_files(lake.silver) == files
    assert values(lake.silver.read(), "job_id") == [
        "a",
        "late",
        "new",
        "on the mark",
        None,
    ]


def test_corrupt_manifest_is_not_treated_as_initial_load(spark, lake):
    silver.run_incremental(lake, "first", postings(spark, make_posting("a")))
    files = data_files(lake.silver)
    corrupt_files(Path(urlparse(lake.silver.folder).path).glob("manifests/*.json"))
    with pytest.raises(Exception, match="Checksum"):
        silver.run_incremental(
            simulate_restart(lake), "second", postings(spark, make_posting("a"))
        )
    assert data_files(lake.silver) == files


def test_reused_load_id_returns_same_report_and_rejects_new_rows(spark, lake):
    lake.bronze.append(
        postings(spark, make_posting("a"), make_posting("junk", "QA", "2026-01-11")),
        "first",
    )
    report = silver.run_incremental(lake, "daily")
    assert silver.run_incremental(simulate_restart(lake), "daily") == report
    lake.bronze.append(
        postings(spark, make_posting("b", extracted="2026-02-01")), "second"
    )
    with pytest.raises(LoadConflictError, match="'daily'"):
        silver.run_incremental(lake, "daily")


def test_rebuild_is_atomic_for_readers(spark, lake):
    for i, month in enumerate(["2025-11", "2025-12", "2026-01"]):
        dates = {"extracted": f"{month}-20", "created": f"{month}-01"}
        lake.bronze.append(
            postings(
                spark, make_posting("again", **dates), make_posting(str(i), **dates)
            ),
            month,
        )
        silver.run_incremental(lake, month)
    with watching(lake.silver, spark) as counts:
        silver.rebuild(lake)
    assert set(counts) == {6, 4} and counts == sorted(counts, reverse=True)


def test_schema_evolution_handles_uppercase_column_names(spark, lake):
    silver.run_incremental(lake, "first", postings(spark, make_posting("old")))
    batch_df = postings(spark, make_posting("new", extracted="2026-02-01")).withColumn(
        "is_predicted", F.lit(True)
    )
    silver.run_incremental(
        lake, "second", batch_df.toDF(*map(str.upper, batch_df.columns))
    )
    assert lake.silver.read().columns[-1] == "is_predicted"
    assert_same_rows(
        lake.silver.read().select("job_id", "is_predicted"),
        [("old", None), ("new", True)],
    )


def test_resumed_backfill_matches_monthly_incremental_runs(spark, lake):
    """January's latest valid row is a duplicate, so the initial estimate of February's high-water mark is wrong."""
    history_df = postings(
        spark,
        make_posting("a", extracted="2026-01-05"),
        make_posting("a", extracted="2026-01-20"),
        make_posting("b", "QA", "2026-01-25"),
        make_posting("b", extracted="2026-02-03"),
        make_posting("c", extracted="2026-04-01"),
    )
    reference_lake = Lakehouse.temporary(spark)
    for month_end in ("2026-01-31", "2026-02-28", "2026-04-30"):
        silver.run_incremental(
            reference_lake, month_end, silver.as_of(history_df, month_end)
        )

    lake.bronze.append(history_df, "history")
    with stop_while_publishing(lake.silver):
        backfill.backfill(lake, months_per_write=1)
    lake = simulate_restart(lake)
    assert values(backfill.run_log(lake), "run_month") == ["2026-01"]
    backfill.backfill(lake, months_per_write=1)
    assert_same_rows(
        lake.silver.read().select(*SILVER_SCHEMA.names),
        reference_lake.silver.read().select(*SILVER_SCHEMA.names),
    )
    assert_same_rows(
        backfill.run_log(lake),
        [
            (
                "2026-01",
                silver.INITIAL_HIGH_WATER_MARK,
                3,
                1,
                parse_timestamp("2026-01-05"),
            ),
            (
                "2026-02",
                parse_timestamp("2026-01-05"),
                3,
                1,
                parse_timestamp("2026-01-20"),
            ),
            (
                "2026-04",
                parse_timestamp("2026-01-20"),
                3,
                1,
                parse_timestamp("2026-04-01"),
            ),
        ],
    )


def test_upsert_applies_newer_versions_and_skips_unaffected_partitions(spark, lake):
    existing_rows = [
        make_posting("old", extracted="2025-06-01"),
        make_posting("edited", company="Acme"),
        make_posting("same time"),
    ]
    latest.start_from(
        lake,
        postings(
            spark,
            *existing_rows,
            make_posting("edited", "Outdated", "2025-06-01"),
            make_posting(None),
        ),
    )
    table = latest.latest_table(lake)
    june_location = table.location(("2025-06",))
    source_df = postings(
        spark,
        make_posting("edited", "Edit", "2026-03-01"),
        make_posting("same time", "Ignored"),
        make_posting("new"),
        make_posting(None),
    )
    latest.upsert_postings(lake, source_df, "march")
    assert table.location(("2025-06",)) == june_location
    assert_same_rows(
        latest.with_merge_outcomes(lake, "march").select(
            "job_id", "job_title", "company", "outcome"
        ),
        [
            ("old", "Data Engineer", None, "kept"),
            ("same time", "Data Engineer", None, "kept"),
            ("edited", "Edit", None, "updated"),
            ("new", "Data Engineer", None, "inserted"),
        ],
    )
    files = data_files(table)
    latest.upsert_postings(lake, source_df, "again")
    assert data_files(table) == files

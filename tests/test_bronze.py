"""Test that bronze ingestion deduplicates postings and is append-only."""

from __future__ import annotations

import pytest

from hirestrata.plans import bronze
from hirestrata.plans.bronze import LoadReport
from hirestrata.schemas import BATCH_SCHEMA, SchemaError
from hirestrata.sources.landing import land_pages, read_landing
from hirestrata.sources.pages import parse_pages
from hirestrata.sources.tables import LoadConflictError
from tests.compare import assert_same_rows, values
from tests.faults import data_files, simulate_restart
from tests.rows import (
    parse_timestamp,
    entry,
    make_df,
    make_page,
    pages,
    make_posting,
    postings,
    make_tracked_companies,
)


def batch(spark, *rows):
    batch_rows = [
        row | {"fetch_seq": index, "created": "2026-01-05T08:00:00+01:00"}
        for index, row in enumerate(rows)
    ]
    return make_df(spark, batch_rows, BATCH_SCHEMA)


def test_ingest_prefers_earliest_run_and_first_tracked_company(spark, lake):
    lake.bronze.append(
        postings(spark, make_posting("known", searched="Old")), "history"
    )
    pages_df = pages(
        spark,
        make_page(
            [entry("shared"), entry("known"), entry(None), entry(None)],
            searched="Second",
        ),
        make_page([entry("own"), entry("shared")], searched="First"),
        make_page([entry("after a gap")], 3, searched="First"),
        make_page([entry("not wanted")], searched="Untracked"),
        make_page(
            [entry("own"), entry("later"), entry("NaN")], searched="Second", run=2
        ),
    )
    tracked_df = make_tracked_companies(spark, "First", "Second", "First")
    assert bronze.ingest(lake, pages_df, tracked_df, "april") == LoadReport(
        loaded=5, skipped=2
    )
    assert_same_rows(
        lake.bronze.read_load("april").select("job_id", "company_name_searched"),
        [
            ("own", "First"),
            ("shared", "First"),
            (None, "Second"),
            ("later", "Second"),
            (None, "Second"),
        ],
    )
    assert bronze.ingest(lake, pages_df, tracked_df, "april") == LoadReport(
        loaded=5, skipped=2
    )
    assert bronze.ingest(lake, pages_df, tracked_df, "again") == LoadReport(
        loaded=2, skipped=5
    )
    assert values(lake.bronze.read_load("again"), "job_id") == [None, None]


def test_batch_is_deduplicated_before_cleaning(spark, lake):
    lake.bronze.append(
        postings(spark, make_posting("1"), make_posting(None)), "history"
    )
    rows = [
        make_posting("1"),
        make_posting("2", "NAN"),
        make_posting("2", "Second copy"),
        make_posting(None),
        make_posting("nan", " nan"),
    ]
    assert bronze.load_batch(lake, batch(spark, *rows), "batch") == LoadReport(
        loaded=3, skipped=1
    )
    created = parse_timestamp("2026-01-05 07:00")
    assert_same_rows(
        lake.bronze.read_load("batch").select("job_id", "job_title", "created"),
        [
            ("2", None, created),
            (None, "Data Engineer", created),
            (None, " nan", created),
        ],
    )


def test_batch_without_new_postings_writes_no_data_files(spark, lake):
    batch_df = batch(spark, make_posting("1"), make_posting("2"))
    bronze.load_batch(lake, batch_df, "first")
    files_before = data_files(lake.bronze)
    assert bronze.load_batch(lake, batch_df, "second") == LoadReport(
        loaded=0, skipped=2
    )
    assert data_files(lake.bronze) == files_before


def test_rejects_reused_load_name_with_different_postings(spark, lake):
    first_report = bronze.load_batch(lake, batch(spark, make_posting("1")), "daily")
    lake = simulate_restart(lake, same_catalog=False)
    assert (
        bronze.load_batch(lake, batch(spark, make_posting("1")), "daily")
        == first_report
    )
    with pytest.raises(LoadConflictError, match="'daily'"):
        bronze.load_batch(lake, batch(spark, make_posting("2")), "daily")
    with pytest.raises(LoadConflictError, match="'daily'"):
        bronze.ingest(
            lake,
            pages(spark, make_page([entry(2)])),
            make_tracked_companies(spark, "Acme"),
            "daily",
        )


def test_rejects_numeric_job_ids(spark, lake):
    batch_df = batch(spark, make_posting("1"))
    with pytest.raises(SchemaError, match="job_id must be string"):
        bronze.load_batch(
            lake, batch_df.withColumn("job_id", batch_df.job_id.cast("long")), "batch"
        )


def test_unreadable_pages_are_quarantined_with_raw_body(spark, lake):
    pages_df = pages(
        spark,
        make_page([entry(1)]),
        make_page([], 2),
        *[make_page("<html>", 3)] * 2,
        make_page("busy", 4, status=503),
    )
    bronze.quarantine_pages(lake, parse_pages(pages_df), "april")
    assert_same_rows(
        bronze.page_quarantine(lake).read().select("page_no", "page_state", "body"),
        [(3, "malformed", "<html>"), (4, "failed", "busy")],
    )


def test_corrupt_records_are_quarantined_with_source_file_path(spark, lake, tmp_path):
    land_pages(pages(spark, make_page([entry(1)])), str(tmp_path))
    # Synthetic corrupt records: two truncated lines and a response with no request metadata.
    lines = [
        '{"company_name_searched":"Acme","page_no":2,"bo',
        '{"company_name_searched":"Acme","pa',
        '{"results":[]}',
    ]
    corrupt_file = tmp_path / "run_id=1" / "damaged.json"
    corrupt_file.write_text("\n".join(lines))
    inspected_df = bronze.inspect_pages(
        lake, read_landing(spark, str(tmp_path)), "april"
    )
    assert_same_rows(inspected_df, [(1, "Acme", 1, "good", 1, 0)])
    quarantined = bronze.page_quarantine(lake).read().collect()
    assert sorted(row.body for row in quarantined) == sorted(lines)
    assert all(
        row.page_state == "damaged" and row.damaged_in.endswith("/damaged.json")
        for row in quarantined
    )

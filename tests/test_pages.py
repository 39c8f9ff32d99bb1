"""Tests for fetching, landing and parsing responses. Bodies are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import json
from io import BytesIO
from unittest.mock import patch
from urllib.error import HTTPError

from hirestrata.reports.extraction import paging_cutoff
from hirestrata.sources import search
from hirestrata.sources.landing import land_pages, read_landing
from hirestrata.sources.pages import flatten, parse_pages, with_entry_counts
from tests.compare import assert_same_rows
from tests.rows import parse_timestamp, entry, make_page, pages, make_tracked_companies


def test_page_state_classification(spark):
    valid_body = '{"results": [{"id": 1}, {}]}'
    cases = [
        (None, valid_body, "failed", 0, 0),
        (400, valid_body, "failed", 0, 0),
        (399, valid_body, "good", 2, 1),
        (200, valid_body.replace(" ", "\n"), "good", 2, 1),
        (200, '{"results": [7, {"id": "1", "company": "text"}]}', "good", 2, 1),
        *(
            (200, body, "malformed", 0, 0)
            for body in (
                None,
                "",
                "<html>",
                "null",
                f"[{valid_body}]",
                valid_body[:-1],
                valid_body + "x",
                valid_body + valid_body,
                f"{valid_body},{valid_body}",
            )
        ),
        (200, valid_body.replace('"', "'"), "malformed", 0, 0),
        (200, '{"results":[{"id":1}]}],"x":[1', "malformed", 0, 0),
        (200, json.dumps({"results": ['{"id": 1}', {"id": 2}]}), "good", 2, 1),
        *(
            (200, body, "empty", 0, 0)
            for body in (
                "{}",
                '{"results": []}',
                '{"results": "x"}',
                valid_body.title(),
            )
        ),
    ]
    pages_df = pages(
        spark,
        *(
            make_page(body, page_no, status=status)
            for page_no, (status, body, *_) in enumerate(cases)
        ),
    )
    page_stats_df = with_entry_counts(parse_pages(pages_df)).select(
        "page_no", "page_state", "postings", "missing_ids"
    )
    assert_same_rows(
        page_stats_df, [(page_no, *case[2:]) for page_no, case in enumerate(cases)]
    )


def test_invalid_field_becomes_null_without_affecting_other_fields(spark):
    results = [
        {
            "id": 7,
            "company": {"display_name": 'A "B"'},
            "salary_min": "5e4",
            "created": "2026-01-31T23:00:00-02:00",
        },
        {
            "id": "8",
            "company": "not an object",
            "salary_min": "negotiable",
            "created": "recently",
            "title": "nan",
        },
        {"ID": "9", "company": None, "salary_min": 1.5},
    ]
    flattened_df = flatten(parse_pages(pages(spark, make_page(results))))
    assert_same_rows(
        flattened_df.select(
            "result_no", "job_id", "job_title", "company", "salary_min", "created"
        ),
        [
            (1, "7", None, 'A "B"', 5e4, parse_timestamp("2026-02-01 01:00")),
            (2, "8", "nan", None, None, None),
            (3, None, None, None, 1.5, None),
        ],
    )


def test_parses_iso_8601_timestamp_variants(spark):
    cases = {
        "20260301T101500Z": "2026-03-01 10:15",
        "20260301T1015-0130": "2026-03-01 11:45",
        "20260301": "2026-03-01",
        "2026-03-01T10:15:00,5Z": "2026-03-01 10:15:00.5",
        "2026-03-01T10Z": "2026-03-01 10:00",
        "2026-03-01T10.25+01": "2026-03-01 09:15",
        "2026-02-28T24:00:00Z": "2026-03-01",
        **dict.fromkeys(
            ["2026-03-01T10:61Z", "2026-02-30T10Z", "2026-0301", "2026-03-01T10+25:00"]
        ),
    }
    flattened_df = flatten(
        parse_pages(
            pages(spark, make_page([entry(text, created=text) for text in cases]))
        )
    )
    assert_same_rows(
        flattened_df.select("job_id", "created"),
        [
            (text, expected and parse_timestamp(expected))
            for text, expected in cases.items()
        ],
    )


def test_pagination_stops_at_first_unusable_page(spark):
    single_result = [entry(1)]
    page_rows = [
        *(make_page(single_result, page_no, "long") for page_no in range(1, 13)),
        *[make_page(single_result * 2, 1, "done")] * 3,
        make_page([], 2, "done"),
        make_page(single_result, 3, "done"),
        make_page(single_result, 1, "gap"),
        make_page(single_result, 3, "gap"),
        make_page(single_result, 1, "down", status=503),
        make_page("{", 1, "cut"),
        make_page(single_result, 11, "late"),
        make_page(single_result, 1, "twice"),
        make_page(single_result * 7, 1, "twice")
        | {"fetched_at": parse_timestamp("2026-04-09")},
        make_page(single_result * 2, 2, "twice"),
    ]
    assert_same_rows(
        paging_cutoff(pages(spark, *page_rows)).drop("run_id"),
        [
            ("long", 10, 10, "limit"),
            ("done", 1, 2, "empty"),
            ("gap", 1, 1, "missing"),
            ("down", 0, 0, "failed"),
            ("cut", 0, 0, "malformed"),
            ("late", 0, 0, "missing"),
            ("twice", 2, 3, "missing"),
        ],
    )


def test_landing_round_trip_is_lossless(spark, tmp_path):
    responses_df = pages(
        spark,
        make_page("{\n broken", searched="a/b 100%=é\t"),
        make_page(None, searched="", run=2, status=None),
        make_page("", searched=" .. "),
    )
    land_pages(responses_df, str(tmp_path))
    assert_same_rows(
        read_landing(spark, str(tmp_path)),
        responses_df.selectExpr("*", "NULL AS damaged_in"),
    )


def test_fetch_pages_paginates_each_distinct_company_once(spark):
    def fake_request(company, page_no):
        if company == "down":
            return 503, '{"results": [1]}'
        return 200, '{"results": [1]}' if company == "endless" or page_no < 3 else "[]"

    companies_df = make_tracked_companies(spark, "short", "endless", "down", "short")
    pages_df = search.fetch_pages(
        companies_df, fake_request, run_id=7, parallel_searches=2, pause_seconds=0
    )
    assert_same_rows(
        pages_df.groupBy("run_id", "company_name_searched").count(),
        [(7, "short", 3), (7, "endless", 10), (7, "down", 1)],
    )


def test_fetch_run_writes_pages_to_landing_zone(spark, tmp_path):
    body = json.dumps({"results": [entry(1)]})
    (tmp_path / "A&B é-1.json").write_text(body)
    landing_dir = str(tmp_path / "landing")
    search.fetch_run(
        make_tracked_companies(spark, "A&B é"),
        tmp_path.as_uri() + "/{company}-{page}.json",
        landing_dir,
        3,
        1,
    )
    assert_same_rows(
        read_landing(spark, landing_dir).drop("fetched_at", "damaged_in"),
        [(3, "A&B é", 1, 200, body), (3, "A&B é", 2, None, None)],
    )


def test_http_error_returns_status_and_body():
    with patch.object(
        search, "urlopen", side_effect=HTTPError("", 429, "", {}, BytesIO(b"slow down"))
    ):
        assert search.make_http_request_fn(
            "https://jobs.example/{page}?company={company}"
        )("Acme", 1) == (429, "slow down")

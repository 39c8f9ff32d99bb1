"""Test reports on small datasets against hand-calculated results, covering ties, null months and calendar gaps."""

from __future__ import annotations

from datetime import date

import pytest

from hirestrata.plans import silver
from hirestrata.plans.gold import compute_tech_mix
from hirestrata.reports import (
    employers,
    extraction,
    history,
    lifetimes,
    rules,
    trends,
    workforce,
)
from hirestrata.schemas import TITLE_LABELS_SCHEMA, TITLE_RULES_SCHEMA
from hirestrata.scratch import materialize
from tests.compare import assert_same_rows
from tests.rows import (
    entry,
    make_df,
    make_page,
    pages,
    make_posting,
    postings,
    make_tracked_companies,
)

COUNTS_SCHEMA = (
    "company_clean string, capability_domain string, year_month string, postings long"
)
# February has no postings. In January, company a's two domains are tied.
HIRING = [
    ("a", "data_ai", "2026-01", 2),
    ("a", "security", "2026-01", 2),
    ("b", "data_ai", "2026-01", 6),
    ("a", "data_ai", "2026-03", 4),
    ("c", "data_ai", "2026-03", 8),
    ("a", "data_ai", "2026-04", 3),
    ("b", "security", "2026-04", 1),
    ("a", "security", None, 9),
]


def build_gold(spark, counts):
    return compute_tech_mix(make_df(spark, counts, COUNTS_SCHEMA), weight="postings")


def build_silver(spark, *rows):
    return silver.transform_to_silver(
        postings(spark, *(row | {"job_id": str(i)} for i, row in enumerate(rows)))
    )


@pytest.fixture(scope="module")
def gold(spark):
    return materialize(build_gold(spark, HIRING))


@pytest.fixture(scope="module")
def staff(spark):
    rows = [
        make_posting(
            "",
            "Senior Data Analyst",
            searched="a",
            location="Hull, QC",
            contract_type="permanent",
        ),
        make_posting("", "Data Analyst", searched="a", location="Remote"),
        make_posting("", "Data Analyst", searched="b", location="Hull", created=None),
        make_posting(
            "", "Data Analyst", searched="b", location="Ajax", created="2026-03-01"
        ),
        make_posting("", "Nurse", searched="b", location=""),
    ]
    return materialize(build_silver(spark, *rows))


def test_focus_shifts_skip_months_without_postings(gold):
    expected = [("a", "2026-03", "2026-01", "data_ai,security", "data_ai", 4)]
    assert_same_rows(
        trends.focus_shifts(gold),
        [*expected, ("b", "2026-04", "2026-01", "data_ai", "security", 1)],
    )


def test_growth_fills_missing_months_and_has_null_rate_after_zero(gold):
    months = [
        ("2026-01", 8, 8, None),
        ("2026-02", 0, 8, -1.0),
        ("2026-03", 12, 20, None),
        ("2026-04", 3, 23, -0.75),
    ]
    growth_df = trends.domain_growth(gold).filter("capability_domain = 'data_ai'")
    assert_same_rows(growth_df, [("data_ai", *month, None) for month in months])


def test_rolling_tech_mix_uses_calendar_month_window(gold):
    rolling_df = (
        trends.rolling_tech_mix(gold)
        .filter("company_clean = 'a' AND year_month > '2026-01'")
        .drop("company_clean")
    )
    march_rows = [
        ("2026-03", "data_ai", 6, 8, 0.75),
        ("2026-03", "security", 2, 8, 0.25),
    ]
    assert_same_rows(rolling_df, [*march_rows, ("2026-04", "data_ai", 7, 7, 1.0)])


def test_surge_requires_six_months_of_history_and_triple_the_mean(spark):
    counts = [
        (company, "security", "2025-01", job_count)
        for company, job_count in (("a", 10), ("b", 11))
    ]
    counts += [(company, "security", "2025-07", 5) for company in "abc"] + [
        ("d", "security", "2025-06", 50)
    ]
    expected = [("a", "2025-07", 5, 10, 3.0), ("c", "2025-07", 5, 0, None)]
    assert_same_rows(trends.hiring_surges(build_gold(spark, counts)), expected)


def test_rank_movers(gold):
    expected = [
        ("a", 2, 1, 4, 3, 1, "up"),
        ("b", None, 2, 0, 1, None, "entered"),
        ("c", 1, None, 8, 0, None, "left"),
    ]
    assert_same_rows(trends.intensity_rank_movers(gold, "2026-04"), expected)


def test_new_capability_entries_exclude_first_month_domains(gold):
    assert_same_rows(
        trends.new_capability_entries(gold), [("b", "security", "2026-04", 6, 1, 0)]
    )


def test_specialization(gold):
    result_df = trends.company_specialization(gold).filter(
        "company_clean = 'a' AND year_quarter = '2026-Q1'"
    )
    expected = [
        ("data_ai", 6, 0.75, 20 / 22, 0.825),
        ("security", 2, 0.25, 2 / 22, 2.75),
    ]
    assert_same_rows(result_df.drop("company_clean", "year_quarter"), expected)


def test_concentration_with_ties_in_null_month(spark):
    counts = [
        (company, "security", None, 4 if company == "a" else 1) for company in "abcdefg"
    ]
    assert_same_rows(
        trends.domain_concentration(build_gold(spark, counts)),
        [("security", None, 7, 10, 0.22, 0.8, 2)],
    )


def test_restatements(spark, gold):
    late_counts = [
        ("a", "data_ai", "2026-01", 2),
        ("a", "networking", "2026-01", 1),
        ("a", "security", None, 1),
    ]
    result_df = trends.restatements(
        gold, build_gold(spark, HIRING + late_counts), "2026-04"
    )
    company_a_changes = [
        ("a", "data_ai", "recounted"),
        ("a", "networking", "added"),
        ("a", "security", "diluted"),
    ]
    assert_same_rows(
        result_df.select(*result_df.columns[:2], "change_kind"),
        [*company_a_changes, ("b", "data_ai", "reranked")],
    )


def test_scorecard(staff):
    expected = [("a", 2, 2, 0, 0, 0, 0, 0, 0.5, 2, "2026-01", "2026-01")]
    expected += [("b", 3, 2, 0, 0, 0, 0, 1, 0.0, 2, "2026-01", "2026-03")]
    assert_same_rows(workforce.company_scorecard(staff), expected)


def test_seniority_mix(staff):
    expected = [
        ("a", "Senior", 1, 0.5, 0.25),
        ("a", "Mid", 1, 0.5, 0.75),
        ("b", "Mid", 2, 1.0, 0.75),
    ]
    assert_same_rows(
        workforce.seniority_mix(staff).drop("capability_domain"),
        [*expected, ("b", "Mid", 1, 1.0, 1.0)],
    )


def test_remote_share(staff):
    months = [
        ("2026-01", 2, 1, 0.5, 1),
        (None, 1, 0, 0.0, 0),
        ("2026-03", 1, 0, 0.0, 0),
    ]
    expected = [
        ("other", "2026-01", 1, 0, 0.0, 0),
        *(("data_ai", *month) for month in months),
    ]
    assert_same_rows(workforce.remote_share_trend(staff), expected)


def test_city_hubs_break_ties_by_name(staff):
    assert_same_rows(
        workforce.city_hubs(staff),
        [("data_ai", 1, "Hull", 2, 2, "a"), ("data_ai", 2, "Ajax", 1, 1, "b")],
    )


def test_subtotals_distinguish_totals_from_null_values(staff):
    result_df = workforce.hiring_subtotals(staff).filter("totalled >= 14")
    result_df = result_df.select("totalled", "contract_type", "postings", "companies")
    assert_same_rows(
        result_df, [(15, None, 5, 2), (14, None, 4, 2), (14, "permanent", 1, 1)]
    )


def make_daily_searches(spark, *daily_job_ids):
    """Build API pages for one search per day. None represents an incomplete search."""
    page_rows = []
    for run, job_ids in enumerate(daily_job_ids, start=1):
        page_rows += [
            make_page(None if job_ids is None else list(map(entry, job_ids)), run=run),
            make_page([], 2, run=run),
        ]
    return pages(spark, *page_rows)


def test_churn_skips_incomplete_search(spark):
    result_df = extraction.listing_churn(
        make_daily_searches(spark, "xy", None, "yzw", "")
    ).drop("company_name_searched")
    day_1, day_3, day_4 = (date(2026, 4, day) for day in (1, 3, 4))
    assert_same_rows(
        result_df,
        [
            (day_1, None, 2, None, None),
            (day_3, day_1, 3, 2, 1),
            (day_4, day_3, 0, 0, 3),
        ],
    )


def test_lifetimes_treat_open_postings_as_right_censored(spark):
    """x closes after one day and y after four, despite one missed listing. z is still open at day four, w at day zero."""
    result_df = lifetimes.posting_lifetimes(
        make_daily_searches(
            spark, "o", "oxyz", "z", "yz", None, ["z", "w", "NaN", None]
        )
    )
    assert_same_rows(
        result_df, [("acme", "data_ai", 4, 2, 4, (1 - 1 / 3) * (1 - 1 / 2))]
    )


def test_run_metrics(spark):
    result_df = extraction.ingest_run_metrics(
        make_daily_searches(spark, "xxk", None, "xy"),
        make_tracked_companies(spark, "Acme"),
        postings(spark, make_posting("k")),
    )
    assert_same_rows(
        result_df, [(1, 3, 1, 1, 1, 1), (2, 0, 0, 0, 0, 0), (3, 2, 0, 1, 1, 1)]
    )


def test_retry_depends_only_on_latest_search(spark):
    companies_df = make_tracked_companies(spark, "Acme", "Never")
    unsearched_row = ("Never", 1, "unsearched", None, None)
    assert_same_rows(
        extraction.searches_to_retry(
            make_daily_searches(spark, None, "x"), companies_df
        ),
        [unsearched_row],
    )
    malformed_row = ("Acme", 0, "malformed", 2, 1)
    assert_same_rows(
        extraction.searches_to_retry(
            make_daily_searches(spark, "x", None), companies_df
        ),
        [unsearched_row, malformed_row],
    )


def test_rule_accuracy(spark):
    title_labels = [{"job_title": "Retail Guard", "capability_label": "security"}] * 2
    title_labels += [
        {"job_title": "Data Guard", "capability_label": "data_ai"},
        {"job_title": "Unreviewed"},
    ]
    proposed_rules_df = make_df(
        spark, [(1, "capability", "guard", True, "security")], TITLE_RULES_SCHEMA
    )
    expected = [
        ("built_in", "data_ai", 1, 3, 1, 1 / 3, 1.0),
        ("built_in", "security", 2, 0, 0, None, 0.0),
    ]
    expected += [
        ("proposed", "data_ai", 1, 0, 0, None, 0.0),
        ("proposed", "security", 2, 3, 2, 2 / 3, 1.0),
    ]
    assert_same_rows(
        rules.rule_accuracy(
            make_df(spark, title_labels, TITLE_LABELS_SCHEMA), proposed_rules_df
        ),
        expected,
    )


def test_reposted_vacancy_counts_once_in_its_first_month(spark):
    days = ["2026-01-25", "2026-02-05", "2026-02-15", "2026-09-01", None, None]
    mix_df = history.vacancy_tech_mix(
        build_silver(
            spark, *(make_posting("", created=day, location="Hull") for day in days)
        )
    )
    assert_same_rows(
        mix_df.select("year_month", "job_count"),
        [("2026-01", 1), ("2026-09", 1), (None, 2)],
    )


def test_company_families_and_tracking_candidates(spark):
    name_pairs = (
        [("b", "Alpha Inc")] * 2
        + [("c", "ALPHA")] * 2
        + [("d", "Gamma")] * 4
        + [("e", "Omega"), ("e", "Trakked")]
    )
    silver_df = materialize(
        build_silver(
            spark,
            *(
                make_posting("", searched=name, company=company)
                for name, company in name_pairs
            ),
        )
    )
    families_df = employers.family_tech_mix(silver_df).select(
        "group_name", "job_count", "tech_intensity_rank", "companies"
    )
    assert_same_rows(families_df, [("alpha", 4, 1, 2), ("d", 4, 1, 1), ("e", 2, 2, 1)])
    candidates_df = employers.companies_to_track(
        silver_df, make_tracked_companies(spark, "Tracked")
    ).drop("last_created", "postings")
    tied_rows = [("alpha", "ALPHA", 4, 2, 1), ("gamma", "Gamma", 4, 1, 1)]
    assert_same_rows(candidates_df, [*tied_rows, ("omega", "Omega", 1, 1, 3)])

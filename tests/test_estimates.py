"""Test approximate and iterative reports against exact results and brute-force implementations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from hirestrata.functions.titles import TECH_DOMAINS
from hirestrata.plans import silver
from hirestrata.plans.trials import derive_silver
from hirestrata.reports import history, queries, rivals, sketches
from tests.compare import assert_same_rows, fetch_sql_rows
from tests.rows import make_df

PROFILE_SCHEMA = "company_clean string, capability_domain string, seniority string"


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_market_breadth(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        """SELECT capability_domain, period, count(*), count(DISTINCT company_clean), count(DISTINCT title_clean)
        FROM (SELECT *, unnest([coalesce(year_month, 'undated'), 'all']) AS period FROM ({{silver_build}}))
        GROUP BY ALL""",
    )
    estimated = sorted(queries.approx_market_breadth(spark, data_dir).collect())
    for actual, expected in zip(estimated, sorted(exact), strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_salary_quantiles(spark, data_dir):
    pay_sql = "SELECT capability_domain, year_month, list(pay) FROM ({{silver_with_pay}}) WHERE pay > 0 GROUP BY ALL"
    pay_by_group = {
        (domain, month): np.array(pay)
        for domain, month, pay in fetch_sql_rows(data_dir, pay_sql)
    }
    for row in queries.approx_salary_quantiles(spark, data_dir).collect():
        pay = pay_by_group.pop((row.capability_domain, row.year_month))
        assert row.paid_postings == len(pay)
        for name, quantile in sketches.PAY_QUANTILES.items():
            assert (
                (pay < row[name]).mean() - 0.01
                <= quantile
                <= (pay <= row[name]).mean() + 0.01
            )
    assert not pay_by_group


def test_frequent_titles(spark, data_dir):
    exact_sql = """SELECT capability_domain, title_clean, count(*), sum(count(*)) OVER (PARTITION BY capability_domain)
        FROM ({{silver_build}}) GROUP BY capability_domain, title_clean"""
    estimated = {
        row[:2]: row[2:]
        for row in queries.approx_frequent_titles(spark, data_dir).collect()
    }
    for domain, title, title_count, domain_count in fetch_sql_rows(data_dir, exact_sql):
        if (domain, title) in estimated:
            assert title_count >= 0.005 * domain_count
            assert estimated[domain, title] == (
                pytest.approx(title_count, abs=0.005 * domain_count),
                domain_count,
            )
        else:
            assert title_count < 0.01 * domain_count


def test_finds_frequent_titles_when_cardinality_exceeds_sketch_capacity(spark):
    title_case_sql = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 99 = 1 THEN 'notable' WHEN id % 201 = 2 THEN 'rare' ELSE"
    titles_df = spark.range(199_000).selectExpr(
        "'other' AS capability_domain",
        f"{title_case_sql} string(id) END AS title_clean",
    )
    estimated = sketches.frequent_titles(titles_df).collect()
    assert {row.domain_postings for row in estimated} == {199_000}
    counts = {row.title_clean: row.approx_postings for row in estimated}
    assert counts == pytest.approx(
        {"hot": 66_334, "notable": 2011}, abs=0.005 * 199_000
    )


def test_pay_index_matches_row_level_backfitting(spark, data_dir):
    pay_rows = fetch_sql_rows(
        data_dir,
        "SELECT capability_domain || seniority, city, company_clean, ln(pay) FROM ({{silver_with_pay}}) "
        "WHERE pay >= 10000",
    )
    effects = [Counter(), Counter(), Counter()]
    for factor, shrinkage in list(enumerate([0, 5, 5])) * 10:
        residuals_by_level = defaultdict(list)
        for *levels, log_pay in pay_rows:
            other_effects = sum(
                effects[other][level]
                for other, level in enumerate(levels)
                if other != factor
            )
            residuals_by_level[levels[factor]].append(log_pay - other_effects)
        effects[factor] = {
            level: sum(residuals) / (len(residuals) + shrinkage)
            for level, residuals in residuals_by_level.items()
        }
    expected = [
        (company, len(residuals), math.exp(effects[2][company]))
        for company, residuals in residuals_by_level.items()
    ]
    assert_same_rows(queries.company_pay_index(spark, data_dir), expected)


def check_peers_and_get_accuracy(postings, peers_df):
    """Assert that each company has five distinct peers with correct cosine similarities.

    Return the fraction of companies whose peer similarities are all within 0.05 of the exact top five.
    """
    companies, company_indices = np.unique(
        [row[0] for row in postings], return_inverse=True
    )
    roles, role_indices = np.unique(
        [row[1] + row[2] for row in postings], return_inverse=True
    )
    profiles = np.zeros((len(companies), len(roles)))
    np.add.at(profiles, (company_indices, role_indices), 1)
    profiles /= np.linalg.norm(profiles, axis=1, keepdims=True)
    peers_by_company = defaultdict(list)
    for row in sorted(peers_df.collect()):
        peers_by_company[row.company_clean].append(row)
    accurate_count = 0
    for index, company in enumerate(companies):
        _, ranks, names, similarities = zip(*peers_by_company[company])
        cosines = profiles @ profiles[index]
        assert ranks == (1, 2, 3, 4, 5) and len(set(names) - {company}) == 5
        assert np.allclose(
            similarities, cosines[np.searchsorted(companies, names)], rtol=0, atol=1e-12
        )
        accurate_count += all(np.sort(cosines)[-2:-7:-1] - similarities <= 0.05)
    return accurate_count / len(companies)


def test_peers_match_brute_force_for_few_companies(spark, data_dir):
    postings = fetch_sql_rows(
        data_dir,
        "SELECT company_clean, capability_domain, seniority FROM ({{silver_build}})",
    )
    assert (
        check_peers_and_get_accuracy(postings, queries.company_peers(spark, data_dir))
        == 1
    )


def test_peers_are_within_tolerance_for_many_companies(spark):
    rng = np.random.default_rng(3)
    samples = (
        rng.integers(7000, size=60_000),
        rng.choice(TECH_DOMAINS, 60_000),
        rng.integers(6, size=60_000),
    )
    postings = [tuple(map(str, row)) for row in zip(*samples)]
    postings += [(f"alike {index}", "security", "0") for index in range(3500)]
    assert (
        check_peers_and_get_accuracy(
            postings, rivals.company_peers(make_df(spark, postings, PROFILE_SCHEMA))
        )
        >= 0.95
    )


def test_two_companies_are_each_others_only_peer(spark):
    postings_df = make_df(
        spark, [("a", "gtm", "Mid"), ("b", "other", "Mid")], PROFILE_SCHEMA
    )
    assert_same_rows(
        rivals.company_peers(postings_df), [("a", 1, "b", 0.0), ("b", 1, "a", 0.0)]
    )


def test_month_completeness_accounts_for_late_arriving_postings(spark, sample_dir):
    postings_df = derive_silver(spark, sample_dir)
    final_counts = dict(postings_df.groupBy("year_month").count().collect())
    months = (
        history.month_completeness(silver.as_of(postings_df, "2025-07-31"))
        .filter("year_month <= '2025-07'")
        .collect()
    )
    raw_count_error = sum(
        abs(row.postings - final_counts[row.year_month]) for row in months
    )
    estimate_error = sum(
        abs(row.expected_postings - final_counts[row.year_month]) for row in months
    )
    assert estimate_error < 0.6 * raw_count_error

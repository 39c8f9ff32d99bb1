"""Tests for every built-in query on sample, edge-case and empty tables.

A query with a reference SQL implementation must return the same columns and rows as DuckDB. The others are
evaluated in `test_estimates` and `test_models`; here they are only smoke-tested on edge-case and empty tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from hirestrata.commands import QUERIES
from hirestrata.sql_twins import has_twin, load_sql
from tests.compare import assert_matches_sql

MAX_CONCURRENT_QUERIES = 5
CASES = [
    *((name, tables) for tables in ("odd_dir", "empty_dir") for name in QUERIES),
    *((name, "sample_dir") for name in filter(has_twin, QUERIES)),
]


def check(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    if has_twin(name):
        assert_matches_sql(result_df, data_dir, load_sql(name))
    else:
        rows = result_df.collect()
        assert len(rows) == len(set(rows))


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected cases concurrently, since single-threaded query planning dominates on small tables."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {
        (case["name"], case["tables"]): pool.submit(
            check, spark, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query(checks, name, tables):
    checks[name, tables].result()

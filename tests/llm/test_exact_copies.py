"""Test exact deduplication against a dictionary-based reference implementation."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from hirestrata.llm import queries
from hirestrata.llm.exact_copies import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_frequent_digests,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    table,
    run_reference_sql,
    with_conflicting_columns,
)

LONG_TEXT = "word " * 400_000
ROWS = [
    *[
        (doc_id, "hot \t\n text" if doc_id % 2 else "hot text")
        for doc_id in range(100, 400)
    ],
    *[(doc_id, f"rare {doc_id // 2}") for doc_id in range(400, 1000)],
    *[
        (1, None),
        (2, ""),
        (3, " "),
        (4, "\r\n"),
        (5, "a b"),
        (6, "a\x0bb"),
        (7, "a b"),
        (8, "A b"),
        (9, " a b"),
    ],
    *[
        (100, "hot text"),
        (None, "hot text"),
        (None, "no id"),
        (None, "no id"),
        (5, "same id, other text"),
    ],
    *[(10, LONG_TEXT + "end"), (11, LONG_TEXT + "End"), (12, LONG_TEXT + " end")],
]


def compute_expected_dedup(rows):
    ids_by_digest = defaultdict(list)
    for doc_id, text in rows:
        ids_by_digest[
            hashlib.sha256(re.sub(r"[ \t-\r]+", " ", text or "").encode()).hexdigest()
        ].append(doc_id)
    for digest, ids in ids_by_digest.items():
        keep_id = min((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield from (
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        )


@pytest.mark.parametrize("one_in", [1, 8, 1024])
def test_results_are_independent_of_frequency_threshold(spark, one_in):
    assert_same_rows(
        find_exact_duplicates(with_conflicting_columns(table(spark, ROWS)), one_in),
        compute_expected_dedup(ROWS),
    )


def test_small_sketch_finds_exactly_the_frequent_digests(spark):
    digests = (
        [f"rare {i}" for i in range(9000)]
        + ["a"] * 4000
        + ["b"] * 1000
        + ["c"] * 900
        + ["d"] * 40
    )
    frequent_df = find_frequent_digests(
        table(spark, enumerate(digests), "doc_id long, text_sha256 string"), one_in=16
    )
    assert_same_rows(frequent_df, [("a", 9000, 4000), ("b", 13000, 1000)])


def test_dedup_keeps_one_row_per_text_and_preserves_columns(spark):
    deduped_df = drop_exact_duplicates(
        with_conflicting_columns(table(spark, ROWS)), one_in=8
    )
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    keep_id_by_digest = {
        digest: keep_id for _, keep_id, _, _, digest in compute_expected_dedup(ROWS)
    }
    assert Counter(
        (row.doc_id, row.keep_id) for row in deduped_df.collect()
    ) == Counter((keep_id, "own keep_id") for keep_id in keep_id_by_digest.values())


def test_empty_table_has_no_duplicates(spark):
    assert (
        find_exact_duplicates(table(spark, [])).isEmpty()
        and drop_exact_duplicates(table(spark, [])).isEmpty()
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.exact_copies(spark, sample_dir),
        run_reference_sql(sample_dir, "exact_copies"),
    )

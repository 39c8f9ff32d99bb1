"""Test norm-bucketed top-k inner product search against a brute-force reference."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from hirestrata.llm import queries
from hirestrata.llm.top_products import _coordinate_filter, _Vectors, top_inner_products
from tests.compare import assert_same_rows
from tests.llm.corpora import table, run_reference_sql, with_conflicting_columns

LONG_VECTOR_SCHEMA = "vec_id long, vector array<long>"
DOUBLE_VECTOR_SCHEMA = "vec_id long, vector array<double>"


def brute_force_top_k(query_rows, candidate_rows, k):
    def filter_valid_rows(rows):
        non_null_rows = (row for row in rows if None not in row and None not in row[1])
        return [row for row in non_null_rows if all(map(math.isfinite, row[1]))]

    for query_id, query in filter_valid_rows(query_rows):
        products = [
            (sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in filter_valid_rows(candidate_rows)
        ]
        top_k = sorted(
            (-score, vec_id) for score, vec_id in products if vec_id != query_id
        )[:k]
        yield from (
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(top_k, 1)
        )


@pytest.mark.parametrize("band_vectors", [50, 8192])
def test_handles_skewed_norms_ties_and_duplicate_vectors(spark, band_vectors):
    rng = random.Random(2)
    vectors = [
        [round(rng.gauss(0, scale)) for _ in range(3)]
        for scale in rng.choices([2, 30, 300], k=1600)
    ]
    rows = list(enumerate(rng.sample(vectors + [[400, -400, 400]] * 800, 2400)))
    result_df = top_inner_products(
        table(spark, rows[::23], LONG_VECTOR_SCHEMA),
        table(spark, rows, LONG_VECTOR_SCHEMA),
        5,
        band_vectors,
    )
    assert_same_rows(result_df, brute_force_top_k(rows[::23], rows, 5))


def test_coordinate_filter_prunes_unit_vectors_without_false_negatives(spark):
    rng = random.Random(4)
    rows = [
        (vec_id, [math.cos(angle := rng.uniform(0, 7)), math.sin(angle)])
        for vec_id in range(4000)
    ]
    result_df = top_inner_products(
        table(spark, rows[:40], DOUBLE_VECTOR_SCHEMA),
        table(spark, rows, DOUBLE_VECTOR_SCHEMA),
        2,
    )
    assert_same_rows(result_df, brute_force_top_k(rows[:40], rows, 2))

    bucket = _Vectors(
        np.arange(1000), np.ones(1000), np.array([vector for _, vector in rows[:1000]])
    )
    selected_mask, query_indices, candidate_indices = _coordinate_filter(
        bucket, np.full(1000, 0.999), bucket, np.full(1000, 100)
    )
    similar_pairs = set(zip(*np.nonzero(bucket.matrix @ bucket.matrix.T >= 0.999)))
    assert (
        selected_mask.all()
        and similar_pairs <= set(zip(query_indices, candidate_indices))
        and len(query_indices) < 2 * len(similar_pairs)
    )


def test_handles_edge_cases_and_products_exceeding_double_precision(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, None),
        (3, [1, None]),
        (None, [9, 9]),
        (4, []),
        (5, [0, 0]),
        (6, [-1, -2, 7]),
    ]
    rows += [
        (7, [2**30 + 1, 1]),
        (8, [2**30 + 1, 2]),
        (9, [2**30 + 1, 3]),
        (10, [1] * 5000),
    ]
    vectors_df = with_conflicting_columns(table(spark, rows, LONG_VECTOR_SCHEMA))
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df, 20, band_vectors=4),
        brute_force_top_k(rows, rows, 20),
    )


def test_excludes_non_finite_vectors(spark):
    rows = [(1, [1.0]), (2, [math.nan]), (3, [-math.inf]), (4, [-0.5])]
    vectors_df = table(spark, rows, DOUBLE_VECTOR_SCHEMA)
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df, 3),
        [(1, 1, 4, -0.5), (4, 1, 1, -0.5)],
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = table(spark, [(1, [1])], LONG_VECTOR_SCHEMA)
    empty_df = table(spark, [], LONG_VECTOR_SCHEMA)
    assert (
        top_inner_products(vectors_df, empty_df, 3).isEmpty()
        and top_inner_products(empty_df, vectors_df, 3).isEmpty()
    )


def test_query_rounds_down_and_skips_invalid_embeddings(spark, tmp_path):
    rows = [
        (20, [-0.001, 0.5]),
        (1, [1.0, 0.999]),
        (2, [math.nan, 1.0]),
        (3, None),
        (4, [None, 1.0]),
        (40, [math.inf]),
    ]
    table(spark, rows, queries.TABLES["embeddings"]).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert_same_rows(
        queries.nearest_vectors(spark, str(tmp_path)), [(20, 1, 1, -1 * 64 + 32 * 63)]
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.nearest_vectors(spark, sample_dir),
        run_reference_sql(sample_dir, "nearest_vectors"),
    )

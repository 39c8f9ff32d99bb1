"""Exact top-k maximum inner product search by norm-bucketed retrieval (LEMP: Teflioudi et al., SIGMOD 2015).

Candidates are sorted by descending norm and partitioned into *bands*; queries are partitioned into blocks. Each task
processes one block and one band, splitting the band into *buckets* of similar norm. A query's current k-th best
score, divided by its norm and the bucket's maximum norm, is the minimum cosine similarity a candidate in that bucket
must reach. If this threshold exceeds 1, the bucket is pruned. Otherwise the cheaper of two filters is chosen for that
query and bucket: by norm, or by the range the threshold allows on the query's largest coordinates. The remaining
candidates are verified by computing their inner products.

Bands are searched in rounds that grow eightfold, and each round starts from the results of all previous rounds.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from hirestrata.llm.arrays import concat_ranges, combine_chunks
from hirestrata.llm.frames import Materializer, with_running_total
from hirestrata.operators.ranking import top_per_group
from hirestrata.scratch import materialize, staging

BAND_VECTORS = 8192
_BUCKET_VECTORS = 1024
_BUCKET_NORM_RATIO = 0.9
_QUERY_BATCH_SIZE = 1024
_FOCUS_COORDINATES = 4
# Cost of gathering and checking one pair, relative to one inner product in a matrix multiplication.
_GATHER_COST = 16
# Relative tolerance applied to bounds so that rounding errors never prune a valid result.
_EPSILON = 1e-6
_INT64_INFO = np.iinfo(np.int64)


def top_inner_products(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    band_vectors: int = BAND_VECTORS,
) -> DataFrame:
    """Return the top `k` candidates per query as `query_id`, one-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `vector`; other columns are ignored. Integer vectors produce exact long scores,
    clamped to that type's range; other vectors produce doubles. Ties are broken by ascending ID. Vectors of different
    dimensions are zero-padded. Candidates with the same ID as the query are excluded. Rows with a null ID, a null
    vector, or a null or non-finite component are dropped. Rows are not deduplicated. If either input is empty, so is
    the result. `band_vectors` limits the number of queries and candidates per task and does not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in (queries_df, candidates_df)
    )
    dtype = "long" if is_integral else "double"
    with staging(queries_df.sparkSession) as stage:
        queries_df = _rank_by_norm(queries_df, dtype, stage).withColumnsRenamed(
            {"position": "query", "vec_id": "query_id"}
        )
        candidates_df = _rank_by_norm(candidates_df, dtype, stage).selectExpr(
            "*", f"position DIV {band_vectors} AS band"
        )
        num_blocks, num_bands = (
            max(df.count() - 1, 0) // band_vectors + 1
            for df in (queries_df, candidates_df)
        )
        top_k_df = queries_df.limit(0).selectExpr(
            "query",
            "query_id",
            "0L AS vec_id",
            f"CAST(0 AS {dtype}) AS score",
            "0 rank",
        )
        first_band, last_band = 0, 0
        while first_band < num_bands:
            round_df = candidates_df.filter(
                F.col("band").between(first_band, last_band)
            )
            max_norm = round_df.agg(F.max("norm")).first()[0] or 0.0
            active_queries_df = queries_df.join(
                top_k_df.filter(F.col("rank") == k).select("query", "vec_id", "score"),
                "query",
                "left",
            )
            active_queries_df = active_queries_df.filter(
                F.isnull("score")
                | (F.col("norm") * (max_norm * (1 + _EPSILON)) >= F.col("score"))
            )
            active_queries_df = active_queries_df.selectExpr(
                "*",
                f"query DIV {band_vectors} AS block",
                f"explode(sequence({first_band}L, {last_band}L)) AS band",
            )
            replicated_df = round_df.selectExpr(
                "*", f"explode(sequence(0L, {num_blocks - 1}L)) AS block"
            )
            matches = active_queries_df.groupBy("block", "band").cogroup(
                replicated_df.groupBy("block", "band")
            )
            top_k_df = top_k_df.drop("rank")
            matches = matches.applyInArrow(
                partial(_search_band, k=k), top_k_df.schema.toNullable()
            )
            top_k_df = stage(
                top_per_group(
                    matches.union(top_k_df),
                    ["query"],
                    [F.desc("score"), "vec_id"],
                    k,
                    "rank",
                )
            )
            first_band, last_band = (
                last_band + 1,
                min(8 * (last_band + 1), num_bands) - 1,
            )
        return materialize(top_k_df.select("query_id", "rank", "vec_id", "score"))


def _rank_by_norm(df: DataFrame, dtype: str, stage: Materializer) -> DataFrame:
    """Return the valid vectors with their `norm` and their `position` in descending norm order."""
    is_valid = (
        "vec_id IS NOT NULL AND forall(vector, x -> abs(double(x)) < double('inf'))"
    )
    norms_df = df.filter(is_valid).selectExpr(
        "CAST(vec_id AS long) AS vec_id",
        f"CAST(vector AS array<{dtype}>) AS vector",
        "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x)) AS norm",
        "monotonically_increasing_id() AS copy",
    )
    ranked_df = with_running_total(
        stage(norms_df), [F.desc("norm"), "vec_id", "copy"], F.lit(1), stage
    )
    return stage(ranked_df.drop("copy", "before"))


class _Vectors(NamedTuple):
    ids: np.ndarray
    norms: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, id_col: str, num_dims: int) -> _Vectors:
        vectors = combine_chunks(table["vector"])
        values = vectors.flatten().to_numpy()
        matrix = np.zeros((len(table), num_dims), values.dtype)
        matrix[np.arange(num_dims) < vectors.value_lengths().to_numpy()[:, None]] = (
            values
        )
        return cls(table[id_col].to_numpy(), table["norm"].to_numpy(), matrix)

    def pick(self, indices: np.ndarray | slice) -> _Vectors:
        return self._make(field[indices] for field in self)

    def directions(self) -> np.ndarray:
        return self.matrix / np.where(self.norms > 0, self.norms, 1)[:, None]


def _search_band(asking: pa.Table, band: pa.Table, k: int) -> pa.Table:
    """For each query in `asking`, return up to `k` band vectors that outrank its current k-th `score` and `vec_id`."""
    num_dims = max(
        combine_chunks(table["vector"]).value_lengths().to_numpy().max(initial=1)
        for table in (asking, band)
    )
    queries, band = _Vectors.of(asking, "query_id", num_dims), _Vectors.of(
        band.sort_by("position"), "vec_id", num_dims
    )
    min_score = _INT64_INFO.min if queries.matrix.dtype == np.int64 else -np.inf
    thresholds = asking["score"].fill_null(min_score).to_numpy().copy()
    threshold_ids = asking["vec_id"].fill_null(_INT64_INFO.max).to_numpy().copy()
    query_indices, ids, scores = np.empty(0, np.int64), band.ids[:0], thresholds[:0]
    start = 0
    while start < len(band.ids):
        num_similar_norms = np.count_nonzero(
            band.norms[start:] >= band.norms[start] * _BUCKET_NORM_RATIO
        )
        bucket = band.pick(
            slice(
                start,
                start
                + np.clip(num_similar_norms, _BUCKET_VECTORS // 8, _BUCKET_VECTORS),
            )
        )
        start += len(bucket.ids)
        active_queries = np.flatnonzero(
            queries.norms * bucket.norms[0] * (1 + _EPSILON) >= thresholds
        )
        matches = [(query_indices, ids, scores)]
        for batch in (
            active_queries[i : i + _QUERY_BATCH_SIZE]
            for i in range(0, len(active_queries), _QUERY_BATCH_SIZE)
        ):
            pair_queries, pair_candidates, products = _search_bucket(
                queries.pick(batch), thresholds[batch], bucket, k
            )
            pair_queries = batch[pair_queries]
            pair_candidates = bucket.ids[pair_candidates]
            is_better = (products > thresholds[pair_queries]) | (
                products == thresholds[pair_queries]
            ) & (pair_candidates < threshold_ids[pair_queries])
            is_better &= pair_candidates != queries.ids[pair_queries]
            matches.append(
                (
                    pair_queries[is_better],
                    pair_candidates[is_better],
                    products[is_better],
                )
            )
        query_indices, ids, scores = map(np.concatenate, zip(*matches))
        order = np.lexsort((~ids, scores, -query_indices))[::-1]
        ranks = concat_ranges(0, np.bincount(query_indices))
        kth = order[ranks == k - 1]
        thresholds[query_indices[kth]], threshold_ids[query_indices[kth]] = (
            scores[kth],
            ids[kth],
        )
        query_indices, ids, scores = (
            column[order[ranks < k]] for column in (query_indices, ids, scores)
        )
    matches = asking.select(["query", "query_id"]).take(query_indices)
    return matches.append_column("vec_id", pa.array(ids)).append_column(
        "score", pa.array(scores)
    )


def _search_bucket(
    queries: _Vectors, thresholds: np.ndarray, bucket: _Vectors, k: int
) -> tuple[np.ndarray, ...]:
    """Return the query index, candidate index and inner product of each pair that may enter the query's top `k`."""
    min_norms = (
        np.maximum(thresholds, 0)
        / np.where(queries.norms > 0, queries.norms, 1)
        * (1 - _EPSILON)
    )
    eligible_counts = np.searchsorted(-bucket.norms, -min_norms, "right")
    min_cosines = min_norms / (bucket.norms[0] or 1)
    use_coord_filter, query_indices, candidate_indices = _coordinate_filter(
        queries, min_cosines, bucket, eligible_counts / _GATHER_COST
    )
    upper_bound = queries.norms.max() * bucket.norms[0]
    products = _exact_matmul(
        queries.matrix[query_indices, None, :],
        bucket.matrix[candidate_indices, :, None],
        upper_bound,
    ).ravel()

    scan_queries = np.flatnonzero(~use_coord_filter)
    scan_limit = eligible_counts[~use_coord_filter].max(initial=0)
    scores = _exact_matmul(
        queries.matrix[scan_queries], bucket.matrix[:scan_limit].T, upper_bound
    )
    keep_mask = (scores >= thresholds[scan_queries, None]) & (
        queries.ids[scan_queries, None] != bucket.ids[:scan_limit]
    )
    rows_to_trim = np.flatnonzero(keep_mask.sum(axis=1) > 2 * k)
    if len(rows_to_trim):
        masked_scores = np.where(
            keep_mask[rows_to_trim],
            scores[rows_to_trim],
            thresholds[scan_queries[rows_to_trim], None],
        )
        keep_mask[rows_to_trim] &= (
            masked_scores >= np.partition(masked_scores, -k, axis=1)[:, [-k]]
        )
    rows, columns = np.nonzero(keep_mask)
    return (
        np.append(query_indices, scan_queries[rows]),
        np.append(candidate_indices, columns),
        np.append(products, scores[rows, columns]),
    )


def _coordinate_filter(
    queries: _Vectors,
    min_cosines: np.ndarray,
    bucket: _Vectors,
    candidate_limits: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return a mask of queries that coordinate pruning brings below `candidate_limits`, and their remaining pairs.

    If two unit vectors are within a given angle, their angles to any axis differ by at most that angle.
    """
    query_angles, bucket_angles = (
        np.arccos(np.clip(vectors.directions(), -1, 1)) for vectors in (queries, bucket)
    )
    max_angles = np.arccos(np.clip(min_cosines, -1, 1)) + _EPSILON
    focus_axes = np.argsort(-np.abs(query_angles - np.pi / 2), axis=1)[
        :, :_FOCUS_COORDINATES
    ]
    # Use one sorted array for all axes, offsetting each so that no search range overlaps another axis.
    sort_keys = (bucket_angles + 8 * np.arange(bucket_angles.shape[1])).ravel()
    order = np.argsort(sort_keys)
    centers = (
        query_angles[np.arange(len(query_angles)), focus_axes[:, 0]]
        + 8 * focus_axes[:, 0]
    )
    starts, ends = np.searchsorted(
        sort_keys[order], [centers - max_angles, centers + max_angles]
    )
    use_coord_filter = (min_cosines > 0) & (ends - starts < candidate_limits)
    counts = (ends - starts) * use_coord_filter
    query_indices = np.repeat(np.arange(len(query_angles)), counts)
    candidate_indices = order[concat_ranges(starts, counts)] // bucket_angles.shape[1]
    axes = focus_axes[query_indices]
    in_range = (
        np.abs(
            query_angles[query_indices[:, None], axes]
            - bucket_angles[candidate_indices[:, None], axes]
        )
        <= max_angles[query_indices, None]
    ).all(axis=1)
    return use_coord_filter, query_indices[in_range], candidate_indices[in_range]


def _exact_matmul(
    left: np.ndarray, right: np.ndarray, upper_bound: float
) -> np.ndarray:
    """Compute `left @ right`, exactly for integers. Doubles suffice when `upper_bound` keeps every sum below 2^53."""
    if left.dtype != np.int64 or upper_bound < 2**52:
        return (left.astype(float) @ right.astype(float)).astype(left.dtype)
    return np.clip(
        left.astype(object) @ right.astype(object), _INT64_INFO.min, _INT64_INFO.max
    ).astype(np.int64)

"""Nearest neighbour search by cosine similarity, using an inverted file (IVF) index.

The n points are clustered into about sqrt(n) cells around fitted centroids. Each point first searches its own cell.
It then probes every other cell that could improve on its k-th neighbour by more than the tolerance, based on the
cell's angular radius and the boundary between the two cells. The same algorithm is used for all input sizes.
"""

from __future__ import annotations

import logging
import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirestrata.operators.joins import join_null_safe
from hirestrata.operators.ranking import top_per_group
from hirestrata.scratch import materialize

log = logging.getLogger(__name__)

MAX_CELLS = 4096
BLOCK_ROWS = 4096
# Sets the minimum average cell size relative to a block; smaller cells cost more to transfer than to search.
CELLS_PER_BLOCK = 16
# Number of points sampled per cell to fit the centroids.
KMEANS_SAMPLES_PER_CELL = 32
KMEANS_ITERATIONS = 8


def nearest_neighbours(
    points: DataFrame,
    count: int,
    tolerance: float,
    pruning_factor: float = 1.0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the `count` nearest neighbours of each point as `rank`, `neighbour` and `similarity`.

    `points` must have a string `id` and a non-zero `vector`. The returned similarities are exact.

    Pruning assumes that points in another cell are at least `pruning_factor` times as far away as its boundary.
    This always holds at 1, where the similarity at every rank is guaranteed to be within `tolerance` of the optimum.
    In high dimensions, however, most boundaries are close and few points lie directly behind them, so a larger
    factor skips most of the search and rarely exceeds the tolerance.
    """
    # Fetch one extra neighbour because each point also matches itself.
    k = count + 1
    normalized = materialize(
        points.select("id", _l2_normalize("vector").alias("vector"))
    )
    # Identical unit vectors are interchangeable, so index at most `k` of them and query with only one.
    capped = materialize(top_per_group(normalized, ["vector"], ["id"], k, "copy"))
    centroids = _fit_centroids(capped.filter("copy = 1"), block_rows)
    index = materialize(
        capped.select("*", _nearest_centroid(centroids).alias("home"))
        .select("*", "home.*")
        .drop("home")
    )
    queries = index.filter("copy = 1").select("id", "vector", "cell")
    min_similarities = dict(index.groupBy("cell").min("closeness").collect())

    def select_top_k(candidates: DataFrame) -> DataFrame:
        return top_per_group(
            candidates, ["id"], [F.desc("similarity"), "neighbour"], k, "place"
        )

    intra_cell = materialize(select_top_k(_search_cells(queries, index, k, block_rows)))
    thresholds = intra_cell.filter(F.col("place") == k).select(
        "id", (F.col("similarity") + tolerance).alias("bar")
    )
    probe_cells = _candidate_cells(centroids, min_similarities, pruning_factor)
    # Force a sort-merge join: points compress so well that Spark would otherwise broadcast them all via the driver.
    probes = materialize(
        queries.join(thresholds.hint("merge"), "id", "left").withColumn(
            "cell", probe_cells
        )
    )
    cross_cell = _search_cells(
        probes.select("id", "vector", F.explode("cell").alias("cell")),
        index,
        k,
        block_rows,
    )

    top_k = select_top_k(intra_cell.drop("place").union(cross_cell))
    top_k_lists = top_k.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("place", "neighbour", "similarity")))
    )
    neighbours = F.slice(
        F.filter("best", lambda match: match["neighbour"] != F.col("id")), 1, count
    )
    top_k_by_vector = (
        top_k_lists.toDF("id", "best").join(queries.hint("merge"), "id").drop("id")
    )
    return (
        join_null_safe(normalized, top_k_by_vector.hint("merge"), ["vector"])
        .select("id", F.posexplode(neighbours).alias("position", "other"))
        .selectExpr("id", "position + 1 AS rank", "other.neighbour", "other.similarity")
    )


def _search_cells(
    queries: DataFrame, index: DataFrame, count: int, block_rows: int
) -> DataFrame:
    """Return each query's top `count` matches from every block of `index` points in the queried cell.

    Both sides of a large cell are split into blocks, so each task multiplies two matrices of bounded size.
    """
    # One row per cell, so at most `MAX_CELLS` rows.
    sizes = queries.groupBy("cell").count().join(index.groupBy("cell").count(), "cell")
    sizes = materialize(sizes.toDF("cell", "rows", "columns"))
    if log.isEnabledFor(logging.INFO):
        log.info(
            "Comparing %s pairs.",
            sizes.selectExpr("sum(rows * columns)").first()[0] or 0,
        )
    grid = F.broadcast(
        sizes.withColumns(
            {axis: F.ceil(F.col(axis) / block_rows) for axis in ("rows", "columns")}
        )
    )

    def assign_blocks(df: DataFrame, split_axis: str, replicate_axis: str) -> DataFrame:
        block_id = F.pmod(F.xxhash64("id"), split_axis)
        all_block_ids = F.explode(F.sequence(F.lit(0), F.col(replicate_axis) - 1))
        points = df.selectExpr("id AS id", "vector AS vector", "cell AS cell")
        return (
            points.join(grid, "cell")
            .withColumn(split_axis, block_id)
            .withColumn(replicate_axis, all_block_ids)
        )

    def search_block(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
        left, right = (
            t["vector"].combine_chunks().flatten().to_numpy().reshape(len(t), -1)
            for t in (query_block, index_block)
        )
        similarities = left @ right.T
        k = min(count, len(index_block))
        columns = np.argpartition(similarities, -k, axis=1)[:, -k:].ravel()
        rows = np.repeat(np.arange(len(query_block)), k)
        matches = (
            query_block.select(["id"])
            .take(rows)
            .append_column("neighbour", index_block["id"].take(columns))
        )
        return matches.append_column(
            "similarity", pa.array(np.minimum(similarities[rows, columns], 1.0))
        )

    block_keys = ["cell", "rows", "columns"]
    blocks = assign_blocks(queries, "rows", "columns").groupBy(*block_keys)
    blocks = blocks.cogroup(
        assign_blocks(index, "columns", "rows").groupBy(*block_keys)
    )
    return blocks.applyInArrow(
        search_block, "id string, neighbour string, similarity double"
    )


def _nearest_centroid(centroids: Broadcast) -> Column:
    """Return a struct of each vector's `cell` and its cosine similarity to that cell's centroid (`closeness`)."""

    @F.arrow_udf("cell int, closeness double")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
        chunks = np.array_split(matrix, len(matrix) // 512 + 1)
        cells = np.concatenate(
            [(chunk @ centroids.value.T).argmax(axis=1) for chunk in chunks]
        ).astype(np.int32)
        return pa.StructArray.from_arrays(
            [cells, (matrix * centroids.value[cells]).sum(axis=1)],
            ["cell", "closeness"],
        )

    return assign_cells("vector")


def _candidate_cells(
    centroids: Broadcast, min_similarities: dict[int, float], pruning_factor: float
) -> Column:
    """Return the other cells that could hold a point above the similarity threshold `bar`, or all if it is null."""
    cell_ids = np.array(sorted(min_similarities), np.int32)
    radii = np.arccos(np.clip([min_similarities[cell] for cell in cell_ids], -1, 1))

    @F.arrow_udf("array<int>")
    def select_probe_cells(
        vectors: pa.Array, own_cells: pa.Array, thresholds: pa.Array
    ) -> pa.Array:
        matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
        own_cells, thresholds, probe_lists = (
            own_cells.to_numpy(),
            thresholds.fill_null(-2.0).to_numpy(),
            [],
        )
        for chunk in np.array_split(np.arange(len(matrix)), len(matrix) // 512 + 1):
            own = centroids.value[own_cells[chunk]]
            others = centroids.value[cell_ids].T
            similarities = matrix[chunk] @ others
            radius_bound = np.arccos(np.clip(similarities, -1, 1)) - radii
            margin = (matrix[chunk] * own).sum(axis=1, keepdims=True) - similarities
            boundary_dist = np.arcsin(
                np.clip(margin / np.sqrt(np.maximum(2 - 2 * own @ others, 1e-12)), 0, 1)
            )
            mask = (
                np.cos(np.clip(pruning_factor * boundary_dist, radius_bound, np.pi))
                + 1e-7
                > thresholds[chunk, None]
            )
            probe_lists += (
                cell_ids[row] for row in mask & (cell_ids != own_cells[chunk, None])
            )
        return pa.array(probe_lists, pa.list_(pa.int32()))

    return select_probe_cells("vector", "cell", "bar")


def _l2_normalize(vector_col: str) -> Column:
    def divide_by_norm(sum_of_squares: Column) -> Column:
        return F.transform(vector_col, lambda x: x / F.sqrt(sum_of_squares))

    return F.aggregate(
        vector_col, F.lit(0.0), lambda acc, x: acc + x * x, divide_by_norm
    )


def _sample_vectors(points: DataFrame, count: int, sample_size: int) -> DataFrame:
    """Return the vectors of the `sample_size` points with the lowest id hashes, out of `count` points in total.

    Every task sends its own top rows to the driver, so hashes far too high to be sampled are filtered out first.
    """
    fraction = (sample_size + 8 * math.sqrt(sample_size) + 16) / max(count, 1)
    candidates = points.filter(F.xxhash64("id") / 2.0**64 + 0.5 <= fraction)
    return (
        candidates.orderBy(F.xxhash64("id"), "id").limit(sample_size).select("vector")
    )


def _fit_centroids(points: DataFrame, block_rows: int) -> Broadcast:
    """Fit spherical k-means on a deterministic sample that does not depend on partitioning."""
    count = points.count()
    k = min(math.isqrt(count) + 1, count * CELLS_PER_BLOCK // block_rows + 1, MAX_CELLS)
    sample = np.array(
        [
            row.vector
            for row in _sample_vectors(
                points, count, k * KMEANS_SAMPLES_PER_CELL
            ).collect()
        ]
    )
    centroids = sample[:k]
    for _ in range(KMEANS_ITERATIONS if len(sample) else 0):
        sums = centroids * 1e-9
        for chunk in np.array_split(sample, len(sample) // 512 + 1):
            np.add.at(sums, (chunk @ centroids.T).argmax(axis=1), chunk)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return points.sparkSession.sparkContext.broadcast(centroids)

"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirestrata.operators.joins import join_null_safe
from hirestrata.scratch import materialize


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return each connected `node` with its `component`, the smallest reachable node. Edges are undirected.

    The number of iterations grows logarithmically with path length, and the number of edges never increases.
    Neighbours are aggregated rather than collected, so even a hub node with a third of all edges is not a bottleneck.
    """
    endpoints = F.greatest(src_col, dst_col).alias("high"), F.least(
        src_col, dst_col
    ).alias("low")
    edges = materialize(input_edges.select(*endpoints).filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    roots = edges.select("low").distinct().select("low", "low")
    return edges.union(roots).toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour, if that is smaller than the node."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("smallest"))
        .withColumnRenamed("high", "low")
    )
    edges_with_min = join_null_safe(edges, min_neighbours, ["low"], "left")
    return edges_with_min.select(
        "high", F.coalesce("smallest", "low").alias("low")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    child = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        join_null_safe(edges, min_neighbours, ["high"])
        .select(child, "smallest")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("hangs", "node")
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("max(hangs) = 1 AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )

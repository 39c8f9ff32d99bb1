"""Ranking operators that avoid collecting a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    rows: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    count: int,
    rank: str,
) -> DataFrame:
    """Return the first `count` rows of each group by `order`, numbered from 1 in the column `rank`.

    Spark applies the limit in every task both before and after the shuffle (`WindowGroupLimit`).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(F.col(rank) <= count)


def global_top_n(
    rows: DataFrame, order: Sequence[Column | str], count: int, rank: str
) -> DataFrame:
    """Return the first `count` rows by `order`, numbered from 1. The limit is applied before the global window."""
    return (
        rows.orderBy(*order)
        .limit(count)
        .withColumn(rank, F.row_number().over(Window.orderBy(*order)))
    )


def with_dense_rank(
    rows: DataFrame, keys: Sequence[str], count: str, rank: str
) -> DataFrame:
    """Add the dense rank of the column `count` within each group, in descending order.

    Only the distinct counts are sorted, and their ranks are joined back. Counts that sum to n have fewer
    than sqrt(2n) + 1 distinct values, so the window stays small even for large groups. The optimizer
    eliminates the join from queries that do not use the rank.
    """
    keyed = rows.withColumn("_group", F.struct(*keys))
    window = Window.partitionBy("_group").orderBy(F.desc(count))
    ranks = (
        keyed.select("_group", count)
        .distinct()
        .withColumn(rank, F.dense_rank().over(window))
    )
    return keyed.join(ranks, ["_group", count], "left").select(*rows.columns, rank)


def with_rank(rows: DataFrame, count: str, rank: str) -> DataFrame:
    """Add the global rank: 1 plus the number of rows with a greater `count`. Only the distinct counts are sorted."""
    rows_before = F.sum("_rows").over(Window.orderBy(F.desc(count))) - F.col("_rows")
    ranks = (
        rows.groupBy(count)
        .agg(F.count("*").alias("_rows"))
        .select(count, (rows_before + 1).cast("int").alias(rank))
    )
    return rows.join(ranks, count).select(*rows.columns, rank)


def share_of_group(count: str, *keys: str) -> Column:
    """Return each row's share of its group total. Intended for aggregated data with few rows per group."""
    return F.col(count) / F.sum(count).over(Window.partitionBy(*keys))


def most_frequent(value: Column | str, count: str) -> Column:
    """Aggregate pre-counted rows to the non-null `value` with the highest `count`, taking the smallest on ties."""
    value = F.col(value) if isinstance(value, str) else value
    return F.min(
        F.when(value.isNotNull(), F.struct(-F.col(count), value.alias("value")))
    )["value"]

"""Exact quantiles of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirestrata.operators.joins import join_null_safe
from hirestrata.operators.slices import with_slices


def exact_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return one row per group, with a column for each named quantile of the finite numbers in `value_col`.

    `counts` has one row per group and value, with the value's frequency in `count_col`. It is read several times,
    so it should be materialized. Null values are ignored.

    Quantile q is at position q * (n - 1) of the sorted values and is interpolated linearly. Spark's built-in
    `percentile` would collect each group in a single task. Instead, a histogram identifies the narrow slices that
    contain the target positions, and only the distinct values in those slices are sorted.
    """
    value = F.col(value_col)
    counts = with_slices(counts.filter(value.isNotNull()), value)

    window = Window.partitionBy(*keys)
    histogram = counts.groupBy(*keys, "slice").agg(F.sum(count_col).alias("size"))
    histogram = histogram.withColumns(
        {
            "slice_start": F.sum("size").over(window.orderBy("slice")) - F.col("size"),
            "n": F.sum("size").over(window),
        }
    )
    positions = {
        name: (F.col("n") - 1) * quantile for name, quantile in quantiles.items()
    }
    start = F.col("slice_start")
    end = F.col("slice_start") + F.col("size")
    target_slices = histogram.filter(
        F.exists(
            F.array(*positions.values()), lambda pos: (pos > start - 1) & (pos < end)
        )
    )

    cum_count = F.sum(count_col).over(
        Window.partitionBy(*keys, "slice").orderBy(value_col)
    )
    ranked = join_null_safe(counts, target_slices, [*keys, "slice"]).withColumn(
        "last_position", start + cum_count - 1
    )

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("last_position") >= position, value))

    def interpolate(position: Column) -> Column:
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (position - F.floor(position)) * (upper - lower)

    return (
        ranked.groupBy(*keys, "n")
        .agg(*(interpolate(pos).alias(name) for name, pos in positions.items()))
        .drop("n")
    )

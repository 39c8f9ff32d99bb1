"""Range bucketing of an ordered column into slices of similar row count that tasks can sort independently."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame

MIN_SLICES = 64
MAX_SLICES = 4096


def with_slices(df: DataFrame, value: Column) -> DataFrame:
    """Add `slice`, a bucket index that is non-decreasing in the non-null `value`. Equal values share a slice.

    The boundaries are approximate quantiles computed in one pass over `df`, so slices are narrower where values
    are dense. They are then fixed as constants, so a recomputed task assigns every row to the same slice.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_slices = min(max(n_partitions, MIN_SLICES), MAX_SLICES)
    numeric_df = df.withColumn("_number", value.cast("double"))
    bounds = numeric_df.approxQuantile(
        "_number", [i / n_slices for i in range(1, n_slices)], 0.25 / n_slices
    )
    bucketizer = Bucketizer(
        splits=sorted({-math.inf, 0.0, *bounds, math.inf}),
        inputCol="_number",
        outputCol="_slice",
    )
    return (
        bucketizer.transform(numeric_df)
        .selectExpr("*", "int(_slice) AS slice")
        .drop("_number", "_slice")
    )

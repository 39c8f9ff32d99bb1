"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Sequence

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirestrata.scratch import materialize

Materializer = Callable[[DataFrame], DataFrame]


def named(name: str) -> Column:
    """Reference a column by its literal name, quoted so that dots are not parsed as field access."""
    return F.col("`" + name.replace("`", "``") + "`")


def pack_row_struct(df: DataFrame, without: Sequence[str] = ()) -> Column:
    """Pack the input columns into a `row` struct to avoid name collisions with an operator's temporary columns.

    `without` lists the lowercase names of columns to exclude because the operator's output replaces them.
    """
    return F.struct(
        *(named(name) for name in df.columns if name.lower() not in without)
    ).alias("row")


def with_running_total(
    df: DataFrame,
    order_by: Sequence[Column | str],
    weight: Column,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Add `position`, the zero-based index in `order_by` order, and `before`, the total `weight` of preceding rows.

    Each task sorts one range partition, and only the partition totals go to a single task. The partitions are
    materialized so that a recomputed task sees the same rows that were counted. `order_by` must be unique per row,
    and `df` should be cheap to read, since Spark scans it an extra time to choose the range boundaries.
    """
    partitioned = materializer(
        df.repartitionByRange(*order_by).withColumns(
            {"_range": F.spark_partition_id(), "_weight": weight}
        )
    )
    totals = partitioned.groupBy("_range").agg(
        F.count("*").alias("_rows"), F.sum("_weight").alias("_total")
    )
    totals_window = Window.orderBy("_range")
    offsets = totals.withColumns(
        {
            name: F.sum(name).over(totals_window) - F.col(name)
            for name in ("_rows", "_total")
        }
    )
    partition_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.join(F.broadcast(offsets), "_range").select(
        *df.columns,
        (F.col("_rows") + F.row_number().over(partition_window) - 1).alias("position"),
        (
            F.col("_total") + F.sum("_weight").over(partition_window) - F.col("_weight")
        ).alias("before"),
    )


def broadcast_model(df: DataFrame, model: object) -> Broadcast:
    """Broadcast a fixed-size `model` along with its code. Python workers reuse it, and its cache, across tasks."""
    return df.sparkSession.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object. A plain broadcast would pickle the object's class by reference."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)

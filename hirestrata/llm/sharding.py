"""Cluster rows into shards on multiple metadata columns by sorting along a Hilbert curve.

Sorting by one column enables data skipping on that column only. A Hilbert curve preserves locality in every
dimension, so each curve segment covers a narrow range of every column and a filter on any of them can prune files.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirestrata.llm.frames import (
    Materializer,
    named,
    pack_row_struct,
    with_running_total,
)
from hirestrata.scratch import staging

CELL_BITS = 8
MAX_DIMENSIONS = 5


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    size: Column | None = None,
    bits: int = CELL_BITS,
) -> DataFrame:
    """Add `curve_index`, a zero-based `shard` and a contiguous zero-based `slot` within the shard to each row.

    Each column in `dimensions` is quantized into 2^`bits` cells of roughly equal total `size`. Numeric, string and
    temporal columns are supported, and nulls sort first. The curve is split into shards whose total `size` differs
    from the mean by at most the size of the largest row. Without `size`, shard row counts differ by at most one.
    A size that is null or below 1 is treated as 1.

    Rows in the same cell, including duplicates, are distributed by row hash, so a cell of any size may span shards.
    Input columns are preserved unless one of the three new columns replaces them. Empty input gives an empty result.
    """
    if (
        num_shards < 1
        or not 1 <= len(dimensions) <= MAX_DIMENSIONS
        or not 1 <= bits <= 12
    ):
        raise ValueError(
            f"Sharding takes at least one shard, 1 to {MAX_DIMENSIONS} dimensions and 1 to 12 bits."
        )
    axes = [f"axis{i}" for i in range(len(dimensions))]
    df = df.select(
        pack_row_struct(df, without=["curve_index", "shard", "slot"]),
        F.greatest(F.lit(1), F.lit(1) if size is None else size)
        .cast("long")
        .alias("size"),
        F.monotonically_increasing_id().alias("copy"),
        *(named(dimension).alias(axis) for dimension, axis in zip(dimensions, axes)),
    )
    with staging(df.sparkSession) as stage:
        df = stage(df.withColumn("draw", F.xxhash64(F.col("row").cast("string"))))
        total_size = df.agg(F.sum("size")).first()[0] or 1
        lower_bounds = _compute_cell_lower_bounds(df, axes, total_size, bits, stage)
        curve_index = hilbert_index(
            [_find_cell_index(df, axis, lower_bounds[axis]) for axis in axes], bits
        )
        indexed_df = df.select(
            "row", "size", "draw", "copy", curve_index.alias("curve_index")
        )
        sorted_df = with_running_total(
            indexed_df, ["curve_index", "draw", "copy"], F.col("size")
        )
    sharded_df = sorted_df.withColumn(
        "shard", _bucket_by_midpoint(total_size, num_shards)
    )
    shard_offsets_df = sharded_df.groupBy("shard").agg(F.min("position").alias("first"))
    sharded_df = sharded_df.join(F.broadcast(shard_offsets_df), "shard")
    return sharded_df.selectExpr(
        "row.*", "curve_index", "shard", "position - first AS slot"
    )


def compute_shard_stats(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return per-shard data-skipping statistics: the row count (`rows`) and each dimension's `min` and `max`."""
    min_max_cols = (
        F.struct(
            F.min(named(name)).alias("min"), F.max(named(name)).alias("max")
        ).alias(name)
        for name in dimensions
    )
    return sharded_df.groupBy("shard").agg(F.count("*").alias("rows"), *min_max_cols)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Each file is sorted by slot to improve row group pruning."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert curve index of a point. Each coordinate must be below 2^`bits`."""
    num_dims = len(coordinates)
    transitions = F.expr(
        f"array({', '.join(map(str, _build_transition_table(num_dims)))})"
    )

    def apply_transition(acc: Column, level: Column) -> Column:
        corner = sum(
            F.shiftleft(F.getbit(acc["point"][axis], level).cast("int"), axis)
            for axis in range(num_dims)
        )
        transition = transitions[F.shiftleft(acc["state"], num_dims) + corner]
        index = F.shiftleft(acc["index"], num_dims) + transition % (1 << num_dims)
        return F.struct(
            acc["point"].alias("point"),
            F.shiftright(transition, num_dims).alias("state"),
            index.alias("index"),
        )

    initial = F.struct(
        F.array(*coordinates).alias("point"),
        F.lit(0).alias("state"),
        F.lit(0).cast("long").alias("index"),
    )
    return F.aggregate(
        F.sequence(F.lit(bits - 1), F.lit(0)), initial, apply_transition
    )["index"]


def _build_transition_table(num_dims: int) -> list[int]:
    """Build the state transition table of the Hilbert curve (Hamilton, Compact Hilbert Indices, 2006).

    A state encodes the corner at which the curve enters a cube and the axis along which it exits. For each state and
    sub-cube, the table packs the next state into the high bits and the sub-cube's curve position into the low bits.
    """
    num_corners = 1 << num_dims

    def to_gray_code(value: int) -> int:
        return value ^ value >> 1

    def rotate_left(corner: int, shift: int) -> int:
        return (
            corner << shift % num_dims | corner >> num_dims - shift % num_dims
        ) % num_corners

    transitions = [0] * (num_corners * num_dims * num_corners)
    for state in range(num_corners * num_dims):
        entry, axis = divmod(state, num_dims)
        for position in range(num_corners):
            child_entry = to_gray_code((position - 1) // 2 * 2) if position else 0
            odd_position = position - 1 | 1 if position else 0
            child_axis = (odd_position ^ odd_position + 1).bit_length() - 1
            next_state = (entry ^ rotate_left(child_entry, axis + 1)) * num_dims + (
                axis + child_axis + 1
            ) % num_dims
            transitions[
                state * num_corners
                + (rotate_left(to_gray_code(position), axis + 1) ^ entry)
            ] = (next_state * num_corners + position)
    return transitions


def _compute_cell_lower_bounds(
    df: DataFrame, axes: list[str], total_size: int, bits: int, stage: Materializer
) -> dict[str, dict[int, str]]:
    """Return each axis's cell lower bounds as strings, using exact quantiles. All axes are ranked in a single sort."""
    exploded_df = df.select(
        "size", *axes, F.posexplode(F.lit(axes)).alias("place", "axis")
    )
    masked_cols = (
        F.when(F.col("axis") == axis, F.col(axis)).alias(axis) for axis in axes
    )
    values_df = stage(
        exploded_df.groupBy("place", "axis", *masked_cols).agg(
            F.sum("size").alias("size")
        )
    )
    values_df = with_running_total(
        values_df, ["place", *axes], F.col("size"), stage
    ).dropna("all", subset=axes)
    values_df = values_df.withColumn(
        "before", F.col("before") - F.col("place").cast("long") * total_size
    )
    min_value = F.coalesce(*(F.min(axis).cast("string") for axis in axes))
    bound_rows = sorted(
        values_df.groupBy("axis", _bucket_by_midpoint(total_size, 1 << bits))
        .agg(min_value)
        .collect()
    )
    return {
        axis: {cell: bound for row_axis, cell, bound in bound_rows if row_axis == axis}
        for axis in axes
    }


def _find_cell_index(df: DataFrame, axis: str, lower_bounds: dict[int, str]) -> Column:
    """Find a value's cell index by binary search over the cell lower bounds. Nulls map to cell 0."""
    cells = [0, *lower_bounds]
    bounds = F.from_json(
        F.lit(json.dumps([None, *lower_bounds.values()])), "array<string>"
    )
    bounds = bounds.cast(f"array<{df.schema[axis].dataType.simpleString()}>")
    strides = F.lit([1 << level for level in reversed(range(len(cells).bit_length()))])
    bound_index = F.aggregate(
        strides,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(bounds, acc + step) <= F.col(axis), acc + step
        ).otherwise(acc),
    )
    return F.expr(f"array({', '.join(map(str, cells))})")[bound_index]


def _bucket_by_midpoint(total_size: int, num_buckets: int) -> Column:
    """Assign each row to one of `num_buckets` equal-width buckets by the midpoint of its cumulative size range."""
    return F.expr(
        f"int(CAST(2 * before + size AS decimal(20)) * {num_buckets} DIV {2 * total_size})"
    )

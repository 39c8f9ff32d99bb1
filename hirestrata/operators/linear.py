"""Iterative sparse linear updates, shared by random walks and additive effects fitting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirestrata.operators.joins import (
    BROADCAST_LIMIT_BYTES,
    HASH_ENTRY_BYTES,
    join_null_safe,
)
from hirestrata.scratch import materialize

STEPS_PER_CHECKPOINT = 6


def iterate_linear(
    entries: DataFrame,
    initial: DataFrame,
    steps: Sequence[str],
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Apply the named `steps` in order to the `initial` vector (`node`, `value`) and return the result.

    `entries` has the columns `step`, `source`, `target`, `weight` and `offset`. Each step produces a new vector in
    which a target's value is sum(weight * source value + offset). Missing source values are treated as 0.

    The size of the largest possible vector is estimated first. If it fits in `broadcast_limit` bytes, vectors are
    broadcast and the entries are never shuffled. Otherwise each step uses a shuffle hash join and relies on Spark's
    skew handling for hot nodes.
    """
    entries = materialize(entries.sortWithinPartitions("step"))
    nodes = (
        entries.select("step", "target")
        .union(initial.select(F.lit(None), "node"))
        .distinct()
    )
    sizes = nodes.groupBy("step").agg(
        F.sum(F.octet_length("target") + HASH_ENTRY_BYTES).alias("bytes")
    )
    join_hint = (
        "broadcast"
        if all(size.bytes <= broadcast_limit for size in sizes.collect())
        else "shuffle_hash"
    )

    matrices = {step: entries.filter(F.col("step") == step) for step in set(steps)}
    new_value = F.expr("sum(weight * coalesce(value, 0) + offset)")
    vector = initial.select("node", "value")
    for iteration, step in enumerate(steps, start=1):
        joined = join_null_safe(
            matrices[step],
            vector.toDF("source", "value").hint(join_hint),
            ["source"],
            "left",
        )
        vector = joined.groupBy("target").agg(new_value).toDF("node", "value")
        if iteration % STEPS_PER_CHECKPOINT == 0:
            vector = materialize(vector)
    return vector

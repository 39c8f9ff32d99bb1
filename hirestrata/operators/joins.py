"""Null-safe, skew-tolerant joins that broadcast only after measuring the data size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 128 * 1024 * 1024
HASH_ENTRY_BYTES = 64


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the key columns from `left`.

    Spark reshuffles both sides of a null-safe join, even a side that was just grouped by the keys. Adaptive query
    execution (AQE) needs that plan shape to split a hot key across tasks, so also use this function to join
    per-key aggregates back to their rows.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def keys_fit_broadcast(
    batch: DataFrame, key: str, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> bool:
    """Check whether a hash table of the string column `key` fits in `limit_bytes`.

    This triggers a job, so `batch` should be cached or materialized. It is worth running before a join with a large
    table, because AQE would only learn the size after it had started shuffling that table.
    """
    size_bytes = batch.selectExpr(
        f"sum(coalesce(octet_length({key}), 0) + {HASH_ENTRY_BYTES})"
    ).first()[0]
    return (size_bytes or 0) <= limit_bytes


def semi_join_on_key(
    table: DataFrame,
    batch: DataFrame,
    key: str,
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Return the rows of a large `table` whose `key` appears in `batch`, using null-safe equality.

    If the keys fit in `limit_bytes`, they are broadcast and the table is only scanned. Otherwise both sides are
    shuffled.
    """
    return join_null_safe(
        table, _keys_with_join_hint(batch, key, limit_bytes), [key], "left_semi"
    )


def anti_join_on_key(
    table: DataFrame,
    batch: DataFrame,
    key: str,
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Return the rows of `table` whose `key` is not in `batch`: the complement of `semi_join_on_key`."""
    return join_null_safe(
        table, _keys_with_join_hint(batch, key, limit_bytes), [key], "left_anti"
    )


def _keys_with_join_hint(batch: DataFrame, key: str, limit_bytes: int) -> DataFrame:
    """Return the keys with a broadcast hint if they fit, or else with a merge hint, deduplicated to avoid skew."""
    keys = batch.select(key)
    return (
        F.broadcast(keys)
        if keys_fit_broadcast(keys, key, limit_bytes)
        else keys.distinct().hint("merge")
    )

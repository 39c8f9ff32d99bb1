"""Deduplication within a batch and against an existing table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirestrata.operators.joins import BROADCAST_LIMIT_BYTES, keys_fit_broadcast
from hirestrata.operators.ranking import top_per_group
from hirestrata.scratch import materialize

# Maximum number of 64-bit slots in the duplicate-key bitmap, regardless of key cardinality.
BITMAP_SLOTS = 1024 * 1024


def keep_first(
    rows: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key according to `order_by`, treating null as a regular key.

    Each task shuffles only its own first row per key, so hot keys add no extra cost.
    """
    return top_per_group(rows, keys, order_by, 1, "_place").drop("_place")


def keep_first_in_place(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    slots: int = BITMAP_SLOTS,
) -> DataFrame:
    """Deduplicate like `keep_first`, skipping the shuffle for unique keys. Suited to wide rows with few duplicates.

    A first pass records the hashes of duplicate keys in a bitmap. False positives from hash collisions are shuffled
    too, which does not affect the result. The input is scanned three times and must not change between scans.
    """
    slot = F.pmod("_hash", F.lit(slots))
    bit_mask = F.expr("shiftleft(1L, int(shiftrightunsigned(_hash, 58)))")
    hashed = df.withColumn("_hash", F.xxhash64(*keys))
    duplicate_hashes = hashed.groupBy("_hash").count().filter("count > 1")
    bitmap = materialize(
        duplicate_hashes.groupBy(slot.alias("_slot")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )
    with_bitmap = hashed.withColumn("_slot", slot).join(
        F.broadcast(bitmap), "_slot", "left"
    )
    is_unique = F.zeroifnull("_bits").bitwiseAND(bit_mask) == 0
    unique_rows, possible_duplicates = (
        with_bitmap.filter(condition).drop("_hash", "_slot", "_bits")
        for condition in (is_unique, ~is_unique)
    )
    return unique_rows.union(keep_first(possible_duplicates, keys, order_by))


def deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    On a stream, `dropDuplicates` sends every copy of a row to the same task. Running this first limits that task to
    one copy per batch of about 10,000 rows, regardless of the number of duplicates.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def filter_new_rows(
    batch: DataFrame, table: DataFrame, key: str, limit: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Return the rows of `batch` whose `key` is null or not in `table`. Only the key column of `table` is read.

    If the batch's keys fit in `limit` bytes, so does the subset found in `table`. Both are then broadcast, and only
    the matching keys are shuffled. Otherwise the batch is sort-merge joined with the table's distinct keys.
    """
    existing_keys = table.select(key)
    if keys_fit_broadcast(batch, key, limit):
        existing_keys = F.broadcast(
            existing_keys.join(
                F.broadcast(batch.select(key)), key, "left_semi"
            ).distinct()
        )
    else:
        existing_keys = existing_keys.distinct().hint("merge")
    return batch.join(existing_keys, key, "left_anti")

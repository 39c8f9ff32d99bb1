"""Pairwise counts of the items shared between owners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirestrata.operators.joins import join_null_safe

OWNERS_PER_BLOCK = 256


def count_shared_items(
    df: DataFrame, owner: str, item: str, block_size: int = OWNERS_PER_BLOCK
) -> DataFrame:
    """Return the `shared` item count for each pair of owners (`owner_a` < `owner_b`) with an item in common.

    `df` must not contain duplicate (owner, item) pairs.

    To avoid generating pairs for every item, single-owner items are dropped, and items with the same owner set
    (identified by a 128-bit fingerprint) are collapsed into one weighted representative. Every generated pair
    therefore appears in the result and is generated once per distinct set. Large sets are split into blocks to
    spread them across tasks.
    """
    fingerprint = [
        F.bit_xor(F.xxhash64(F.lit(seed), owner)).alias(f"print_{seed}")
        for seed in range(2)
    ]
    owner_sets = (
        df.groupBy(item)
        .agg(F.count("*").alias("owners"), *fingerprint)
        .filter("owners > 1")
        .groupBy("owners", "print_0", "print_1")
        .agg(F.min(item).alias(item), F.count("*").alias("weight"))
        .select(item, "weight", F.ceil(F.col("owners") / block_size).alias("blocks"))
    )
    members = join_null_safe(df, owner_sets, [item])
    block_id = F.pmod(F.xxhash64(owner), "blocks")
    all_block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = members.select(
        item,
        "weight",
        F.col(owner).alias("owner_a"),
        block_id.alias("a"),
        all_block_ids.alias("b"),
    )
    right = members.select(
        item,
        F.col(owner).alias("owner_b"),
        all_block_ids.alias("a"),
        block_id.alias("b"),
    )
    return (
        left.join(right.hint("shuffle_hash"), [item, "a", "b"])
        .filter(F.col("owner_a") < F.col("owner_b"))
        .groupBy("owner_a", "owner_b")
        .agg(F.sum("weight").alias("shared"))
    )

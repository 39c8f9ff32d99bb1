"""Exact deduplication that avoids skew by keeping frequent texts out of the shuffle.

A Misra-Gries sketch finds candidate heavy-hitter digests. Their exact counts and canonical ids are broadcast, so
their duplicates are resolved map-side. Every other digest covers a small share of the rows and is shuffled as usual.

Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space. A null text counts as
empty. The canonical row of a duplicate group is the one with the smallest `doc_id`, with nulls ordered last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirestrata.llm.frames import pack_row_struct
from hirestrata.operators.dedup import keep_first
from hirestrata.scratch import materialize, staging

HEAVY_HITTER_DIVISOR = 1024
_MERGE_TASKS = 64
# Matches any whitespace run except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """Return the SHA-256 hex digest of the normalized text."""
    return F.sha2(
        F.regexp_replace(F.coalesce(text, F.lit("")), _IRREGULAR_WHITESPACE, " "), 256
    )


def find_exact_duplicates(
    documents: DataFrame, one_in: int = HEAVY_HITTER_DIVISOR
) -> DataFrame:
    """Return each row's `doc_id`, canonical `keep_id`, `group_size`, `kept` flag and `text_sha256`.

    Repeats of the canonical row all count towards the group and are all marked `kept`, since they share an id. Only
    `doc_id` and `text` are read, and texts are never truncated. Empty input returns no rows.
    """
    digests = materialize(_compute_digests(documents))
    joined = digests.join(
        F.broadcast(find_frequent_digests(digests, one_in)), "text_sha256", "left"
    )
    digest_window = Window.partitionBy("text_sha256")
    infrequent = joined.filter("group_size IS NULL").withColumns(
        {
            "keep_id": F.min("doc_id").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    resolved = joined.filter("group_size IS NOT NULL").unionByName(infrequent)
    return resolved.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(
    documents: DataFrame, one_in: int = HEAVY_HITTER_DIVISOR
) -> DataFrame:
    """Keep exactly one row per text, preserving all columns regardless of name. Ties are broken arbitrarily."""
    with staging(documents.sparkSession) as stage:
        heavy_hitters = find_frequent_digests(
            stage(_compute_digests(documents)), one_in
        )
    joined = _compute_digests(documents, pack_row_struct(documents)).join(
        F.broadcast(heavy_hitters), "text_sha256", "left"
    )
    candidates = joined.filter("group_size IS NULL OR doc_id <=> keep_id")
    return keep_first(candidates, ["text_sha256"], [F.asc_nulls_last("doc_id")]).select(
        "row.*"
    )


def find_frequent_digests(digests: DataFrame, one_in: int) -> DataFrame:
    """Return each duplicate `text_sha256` found in over `1 / one_in` of the rows, with its `keep_id` and `group_size`.

    There are fewer than `one_in` such digests. Spark's frequent-items sketch is a mergeable Misra-Gries summary
    (Anderson et al., IMC 2017): each task keeps a fixed number of counters and decrements them all when none is
    free. With six counters per possible result, the count error is below half the threshold, so the top
    `2 * one_in` items include every frequent digest. These candidates are then counted exactly.
    """
    num_counters = 6 * one_in
    sketches = digests.groupBy(F.spark_partition_id() % _MERGE_TASKS).agg(
        F.expr(f"approx_top_k_accumulate(text_sha256, {num_counters}) AS summary"),
        F.count("*").alias("rows"),
    )
    # Spark cannot merge zero sketches. The grouping key ensures that empty input produces no group to merge.
    merged = sketches.groupBy(F.col("rows") > 0).agg(
        F.expr(f"approx_top_k_combine(summary, {num_counters}) AS summary"),
        F.sum("rows").alias("rows"),
    )
    candidates = merged.selectExpr(
        f"explode(approx_top_k_estimate(summary, {2 * one_in}).item) AS text_sha256",
        "rows",
    )
    exact_counts = (
        digests.join(F.broadcast(candidates), "text_sha256")
        .groupBy("text_sha256", "rows")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return materialize(
        exact_counts.filter(f"group_size > greatest(1, rows / {one_in})").drop("rows")
    )


def _compute_digests(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    return documents.select(
        "doc_id", text_digest(F.col("text")).alias("text_sha256"), *extra_cols
    )

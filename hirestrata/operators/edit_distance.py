"""Exact similarity join of names within edit distance 2, using blocking keys to avoid a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_EDIT_DISTANCE = 2

# A name of n characters has about n * n / 2 deletion variants, so longer names are blocked on three segments instead.
MAX_VARIANT_NAME_LENGTH = 96


def find_fuzzy_matches(names: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return every (`name`, `candidate`) pair within two edits, with its Levenshtein `distance`.

    Each input must contain only its respective column, without duplicates. An edit inserts, deletes or substitutes
    one code point. Distances are computed only after joining on blocking keys that every matching pair must share:

    * Deletion variants: two matching names become equal after deleting at most two characters from each. Other
      names rarely share a variant, even if thousands of them end in 'technologies'.
    * Segments: two edits leave one of a long candidate's three segments intact, shifted by at most two positions.
    """
    max_length = MAX_VARIANT_NAME_LENGTH
    name_length = F.length("name")
    candidate_length = F.length("candidate")
    name_keys = _deletion_variant_keys(
        names.filter(name_length <= max_length + MAX_EDIT_DISTANCE), "name"
    ).unionByName(
        _segment_blocking_keys(
            names.filter(name_length > max_length - MAX_EDIT_DISTANCE),
            "name",
            slack=MAX_EDIT_DISTANCE,
        )
    )
    candidate_keys = _deletion_variant_keys(
        candidates.filter(candidate_length <= max_length), "candidate"
    ).unionByName(
        _segment_blocking_keys(
            candidates.filter(candidate_length > max_length), "candidate", slack=0
        )
    )
    # Force a sort-merge join: the optimizer misses that each name has hundreds of keys and could broadcast a side.
    return (
        name_keys.join(candidate_keys.hint("merge"), "key")
        .select("name", "candidate")
        .distinct()
        .withColumn("distance", F.levenshtein("name", "candidate", MAX_EDIT_DISTANCE))
        .filter("distance >= 0")
    )


def _deletion_variant_keys(names: DataFrame, name_col: str) -> DataFrame:
    """Generate a blocking key for each way to delete up to two characters. Position 0 means no deletion."""
    repartitioned = names.repartition(
        names.sparkSession.sparkContext.defaultParallelism, name_col
    )
    return (
        repartitioned.withColumn(
            "second", F.explode(F.sequence(F.lit(0), F.length(name_col)))
        )
        .withColumn(
            "rest",
            F.expr(
                f"concat(left({name_col}, second - 1), substr({name_col}, second + 1))"
            ),
        )
        .withColumn("first", F.expr("explode(sequence(0, greatest(second - 1, 0)))"))
        .select(
            name_col,
            F.expr(
                "xxhash64(concat(left(rest, first - 1), substr(rest, first + 1))) AS key"
            ),
        )
    )


def _segment_blocking_keys(names: DataFrame, name_col: str, slack: int) -> DataFrame:
    """Generate blocking keys for a name's three segments, varying the name length and offset by up to `slack`."""
    deltas = F.explode(F.sequence(F.lit(-slack), F.lit(slack)))
    return (
        names.withColumn("stretch", deltas)
        .withColumn("shift", deltas)
        .withColumn("third", F.explode(F.sequence(F.lit(0), F.lit(MAX_EDIT_DISTANCE))))
        .withColumn("length", F.length(name_col) + F.col("stretch"))
        .withColumn("width", F.expr(f"int(length div {MAX_EDIT_DISTANCE + 1})"))
        .select(
            name_col,
            F.expr(
                f"xxhash64(length, third, substr({name_col}, third * width + shift + 1, width)) AS key"
            ),
        )
    )

"""SCD Type 2 histories: collapse repeated observations of a key into periods with unchanged values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirestrata.functions.times import to_epoch_seconds
from hirestrata.operators.joins import join_null_safe
from hirestrata.operators.slices import with_slices


def build_version_history(
    observations: DataFrame, key: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return one row per version, with `version_no`, the `tracked_cols`, `valid_from`, `valid_to` and `sightings`.

    A new version starts whenever a tracked value differs from the key's previous observation. Observations with
    the same key and timestamp must be duplicates, and are counted once.

    To avoid processing a hot key in a single task, time is split into slices of similar row count. Each slice of a
    key is scanned independently, and only one summary row per slice is sorted to number versions across slices.
    """
    states = observations.select(
        key, F.col(time_col).alias("at"), F.struct(*tracked_cols).alias("state")
    )
    runs = _find_runs_within_slices(
        with_slices(states, to_epoch_seconds(F.col("at"))).distinct(), key
    )
    runs_with_context = join_null_safe(
        runs, _compute_cross_slice_context(runs, key), [key, "slice"], "left"
    ).fillna(0, ["rows_before", "versions_before", "continues"])
    next_version_row = F.coalesce(
        F.col("rows_before") + F.col("next.row"),
        "later.row",
        "end_row",
        F.col("rows") + 1,
    )
    return runs_with_context.filter(F.col("run") > F.col("continues")).select(
        key,
        (F.col("versions_before") + F.col("run") - F.col("continues"))
        .cast("int")
        .alias("version_no"),
        "state.*",
        F.col("at").alias("valid_from"),
        F.coalesce("next.at", "later.at").alias("valid_to"),
        (next_version_row - F.col("rows_before") - F.col("row")).alias("sightings"),
    )


def _find_runs_within_slices(observations: DataFrame, key: str) -> DataFrame:
    """Return the first row of each run of equal states in a slice, with its row number and the `next` run's start."""
    slice_window = Window.partitionBy(key, "slice")
    window = slice_window.orderBy("at")
    window_cols = {
        "row": F.row_number().over(window),
        "rows": F.count("*").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        "changed": ~F.col("state").eqNullSafe(F.lag("state").over(window)),
    }
    return (
        observations.withColumns(window_cols)
        .filter("changed")
        .withColumns(
            {
                "run": F.row_number().over(window),
                "next": F.lead(F.struct("at", "row")).over(window),
            }
        )
    )


def _compute_cross_slice_context(runs: DataFrame, key: str) -> DataFrame:
    """Compute each slice's row and version offsets within its key. Single-slice keys, the majority, are omitted.

    `continues` is 1 if the slice's first run continues the previous version, and `later` is the first version
    that starts after the slice.
    """
    slices = runs.groupBy(key, "slice").agg(
        F.max("rows").alias("size"),
        F.count("*").alias("runs"),
        F.min(F.struct("at", "state", "next")).alias("first"),
        F.max_by("state", "at").alias("last_state"),
    )
    key_window = Window.partitionBy(key)
    ordered_window = key_window.orderBy("slice")
    slices = slices.withColumns(
        {
            "end_row": F.sum("size").over(key_window) + 1,
            "rows_before": F.sum("size").over(ordered_window) - F.col("size"),
            "continues": F.col("first.state")
            .eqNullSafe(F.lag("last_state").over(ordered_window))
            .cast("int"),
        }
    ).filter(F.col("end_row") > F.col("size") + 1)

    n_new_versions = F.col("runs") - F.col("continues")
    first_row = F.struct("first.at", F.lit(1).alias("row"))
    local_start = F.when(F.col("continues") == 1, F.col("first.next")).otherwise(
        first_row
    )
    global_start = F.when(
        n_new_versions > 0,
        local_start.withField("row", local_start["row"] + F.col("rows_before")),
    )
    following_window = key_window.orderBy(F.desc("slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return slices.select(
        key,
        "slice",
        "end_row",
        "rows_before",
        "continues",
        (F.sum(n_new_versions).over(ordered_window) - n_new_versions).alias(
            "versions_before"
        ),
        F.min(global_start).over(following_window).alias("later"),
    )

"""Sessionization of events by inactivity gap.

Time is bucketed into slots as long as the gap. All events in a slot belong to the same session, so they are
pre-aggregated before the shuffle. Only each key's slots are then sorted, regardless of how many events it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def aggregate_session_slots(
    events: DataFrame, keys: Sequence[str], order: Sequence[str], gap_days: int
) -> DataFrame:
    """Return the number of `events` and the `first` and `last` event for each key and slot.

    Events are represented as structs of the `order` columns, the first of which must be the event time.
    """
    slot = F.floor(F.unix_date(F.to_date(order[0])) / gap_days).alias("slot")
    event = F.struct(*order)
    return events.groupBy(*keys, slot).agg(
        F.min(event).alias("first"),
        F.max(event).alias("last"),
        F.count("*").alias("events"),
    )


def merge_slots(
    slots: DataFrame, keys: Sequence[str], time_field: str, gap_days: int
) -> DataFrame:
    """Merge adjacent slots into sessions, each with its `first` and `last` event and its number of `events`.

    A slot may have several partial aggregates, such as one per streaming micro-batch.
    """
    window = Window.partitionBy(*keys).orderBy("first", "last", "events")
    previous_end = F.max(F.col("last")[time_field]).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("first")[time_field] > previous_end + F.make_dt_interval(
        F.lit(gap_days)
    )
    return (
        slots.withColumn("after_gap", is_new_session)
        .withColumn("session", F.count_if("after_gap").over(window))
        .groupBy(*keys, "session")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("events").alias("events"),
        )
        .drop("session")
    )


def sessionize(
    events: DataFrame, keys: Sequence[str], order: Sequence[str], gap_days: int
) -> DataFrame:
    """Return one row per session. An event more than `gap_days` after the previous one starts a new session."""
    return merge_slots(
        aggregate_session_slots(events, keys, order, gap_days), keys, order[0], gap_days
    )

"""Rollout and rollback of title rules in Gold. Silver keeps the built-in labels."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirestrata.plans import gold, silver
from hirestrata.plans.reclassify import rule_rollouts_table
from hirestrata.schemas import TITLE_RULES_SCHEMA
from hirestrata.sources.inputs import create_small_dataframe
from hirestrata.sources.lakehouse import Lakehouse
from hirestrata.sources.tables import Partition


def roll_out(lake: Lakehouse, rules: DataFrame, from_month: str) -> gold.GoldReport:
    """Reprocess Bronze with `rules` and republish Gold from `from_month` onward. Earlier months are unchanged.

    The rules are persisted in the lakehouse, superseding any previous rollouts for those months, and apply to every
    later publish, refresh and stream.
    """
    # Add an all-null placeholder row, which matches nothing, so that an empty rule list can still be stored.
    rules = rules.select(*TITLE_RULES_SCHEMA.names).union(
        create_small_dataframe(
            lake.spark, [[None] * len(TITLE_RULES_SCHEMA)], TITLE_RULES_SCHEMA
        )
    )
    superseded = _rollouts_from(lake, from_month)
    rule_rollouts_table(lake).replace_partitions(
        rules.withColumn("from_month", F.lit(from_month)), superseded
    )
    postings = silver.transform_to_silver(
        silver.read_bronze_after(lake, silver.INITIAL_HIGH_WATER_MARK)
    )
    return gold.publish(lake, postings.filter(F.col("year_month") >= from_month))


def roll_back(lake: Lakehouse, from_month: str) -> gold.GoldReport:
    """Delete the rollouts starting in or after `from_month` and recompute Gold from that month onward."""
    table = rule_rollouts_table(lake)
    table.replace_partitions(table.read().limit(0), _rollouts_from(lake, from_month))
    months = {
        month
        for *_, month in lake.silver.partitions() + lake.gold.partitions()
        if month and month >= from_month
    }
    return gold.refresh_months(lake, sorted(months))


def _rollouts_from(lake: Lakehouse, from_month: str) -> list[Partition]:
    if not re.fullmatch(r"\d{4}-\d\d", from_month):
        raise ValueError(f"{from_month!r} is no month of the form 2026-01.")
    return [
        partition
        for partition in rule_rollouts_table(lake).partitions()
        if partition[0] >= from_month
    ]

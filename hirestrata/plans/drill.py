"""Recovery drills that verify, on your own storage and data, that a crash causes no data loss or duplicates."""

from __future__ import annotations

import logging
from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirestrata.plans import gold, medallion, silver
from hirestrata.scratch import materialize
from hirestrata.sources.lakehouse import LAYERS, Lakehouse
from hirestrata.sources.tables import Table

log = logging.getLogger(__name__)


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def run_with_stops(
    lake: Lakehouse, pages: DataFrame, tracked: DataFrame, run_name: str
) -> DataFrame:
    """Run the pipeline with one simulated crash and restart per layer; return the final tables' row counts.

    Each crash is injected mid-commit: the layer's files are written and publishing has begun, but they are not yet
    visible to readers. A stage with nothing to write crashes just before it reports success. Each restart relies
    only on persisted state.
    """
    for layer in LAYERS:
        try:
            for report in medallion.iter_stages(
                _CrashingLakehouse(lake, layer), pages, tracked, run_name
            ):
                if report.stage == layer:
                    raise SimulatedCrash(layer)
        except SimulatedCrash:
            log.info("Run %s was stopped in %s.", run_name, layer)
    lake = lake.reopened()
    medallion.run(lake, pages, tracked, run_name)
    return medallion.layer_census(lake)


def reprocess_with_stops(lake: Lakehouse) -> DataFrame:
    """Rebuild Silver and republish Gold, failing each once; return the counts a SQL reader saw in each `phase`.

    The phases are 'before', 'failed' and 'after'. The first two must match because table updates are atomic.
    """
    snapshots = []

    def record_counts(layer: str, table_name: str, phase: str) -> None:
        counts = medallion.count_layer_rows(
            layer, lake.spark.sql(f"SELECT * FROM {table_name}")
        )
        snapshots.append(
            materialize(
                counts.select("layer", F.lit(phase).alias("phase"), *counts.columns[1:])
            )
        )

    for layer, publish in (("silver", silver.rebuild), ("gold", gold.publish)):
        table_name = getattr(lake, layer).name
        record_counts(layer, table_name, "before")
        with suppress(SimulatedCrash):
            publish(_CrashingLakehouse(lake, layer))
        record_counts(layer, table_name, "failed")
        publish(lake.reopened())
        record_counts(layer, table_name, "after")
    return reduce(DataFrame.union, snapshots)


class _CrashingTable(Table):
    def _publish(self, statements: list[str]) -> None:
        raise SimulatedCrash(self.name)


class _CrashingLakehouse(Lakehouse):
    def __init__(self, lake: Lakehouse, stopping_layer: str):
        super().__init__(lake.spark, lake.root, lake.name)
        self._stopping_layer = stopping_layer

    def _table_type(self, layer: str) -> type[Table]:
        return _CrashingTable if layer == self._stopping_layer else Table

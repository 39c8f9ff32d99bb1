"""Helpers for injecting faults into jobs and inspecting the resulting state."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from hirestrata.plans.drill import SimulatedCrash
from hirestrata.sources.lakehouse import Lakehouse
from hirestrata.sources.tables import Table


@contextmanager
def stop_while_publishing(table: Table) -> Iterator[None]:
    """Inject a crash between committing and publishing a write to `table`, and assert that the block raises."""
    with patch.object(table, "_publish", side_effect=SimulatedCrash(table.name)):
        with pytest.raises((SimulatedCrash, StreamingQueryException), match=table.name):
            yield


@contextmanager
def watching(table: Table, spark: SparkSession) -> Iterator[list[int]]:
    """Record the row count of `table` visible to a SQL reader after each catalog statement in the block."""
    counts, original_sql = [], spark.sql

    def run_and_count(*args: object) -> object:
        result = original_sql(*args)
        counts.append(original_sql(f"SELECT count(*) FROM {table.name}").first()[0])
        return result

    with patch.object(spark, "sql", run_and_count):
        yield counts


def simulate_restart(lake: Lakehouse, same_catalog: bool = True) -> Lakehouse:
    """Reopen the lakehouse as a new application would. Without `same_catalog`, a new name simulates an empty catalog."""
    name = lake.name if same_catalog else f"anew_{uuid.uuid4().hex}"
    return Lakehouse(lake.spark, lake.root, name)


def data_files(table: Table) -> set[Path]:
    """Return every Parquet file under the table's directory, including orphaned files."""
    return set(Path(urlparse(table.folder).path).rglob("*.parquet"))


def corrupt_files(files: Iterable[Path]) -> None:
    """Overwrite the files with invalid data so that any job reading them fails."""
    for file in files:
        file.write_bytes(b"corrupted for the test" * 1000)

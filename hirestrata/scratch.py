"""Materialization and caching of intermediate results, resilient to executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hirestrata.session import unless_set
from hirestrata.sources.files import HadoopFileSystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Without this, a small batch is cached with as many partitions as the cluster's largest job needs.
_COALESCE_PARTITIONS_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
# Upstream shuffle files are no longer needed once a result is materialized.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hirestrata-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a unique subdirectory of the shared directory. It is deleted on application exit."""
    scratch_dir = f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    HadoopFileSystem(spark, scratch_dir).make_temporary_folder(scratch_dir)
    return scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared directory and read them back, so that they are computed only once.

    This truncates the lineage and gives the optimizer accurate size statistics.
    """
    return _materialize_to_parquet(rows, create_scratch_dir(rows.sparkSession, "stage"))


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a scoped `materialize` function whose files are deleted when the context exits."""
    staging_dir = create_scratch_dir(spark, "stages")
    try:
        yield lambda rows: _materialize_to_parquet(
            rows, f"{staging_dir}/{uuid.uuid4().hex}"
        )
    finally:
        HadoopFileSystem(spark, staging_dir).remove_temporary_folder(staging_dir)


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    with unless_set(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.mode("append").parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within the context and unpersist on exit. Lost partitions are recomputed."""
    with unless_set(rows.sparkSession, _COALESCE_PARTITIONS_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

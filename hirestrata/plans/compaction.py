"""Small-file compaction for the monthly partitions written by Silver loads."""

from __future__ import annotations

import logging
from collections import defaultdict
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hirestrata.operators.joins import join_null_safe
from hirestrata.plans.gold import Month
from hirestrata.schemas import LONG, TEXT, build_schema
from hirestrata.sources.inputs import create_small_dataframe
from hirestrata.sources.lakehouse import Lakehouse
from hirestrata.sources.tables import LOAD_ID, Table

log = logging.getLogger(__name__)

TARGET_BYTES = 128 * 1024 * 1024
READER_GRACE_SECONDS = 6 * 3600.0

# Maps each month to its partitions, with their file count (`files`) and total size (`bytes`).
PartitionLayout = dict[Month, list[Row]]


def compact_silver(
    lake: Lakehouse,
    target_bytes: int = TARGET_BYTES,
    grace_seconds: float = READER_GRACE_SECONDS,
) -> DataFrame:
    """Compact each month's small files into files of about `target_bytes` and return statistics for every month.

    A month smaller than the target becomes a single file. Files that are already large enough are skipped, so a
    second run rewrites nothing. The swap is atomic for readers. Compacted rows are unchanged except for `load_id`,
    which identifies their new partition; their original loads still count as committed.

    Replaced files written by this run, as in a stream that compacts periodically, are released after
    `grace_seconds`. Those from earlier runs are listed by `unused_folders`.
    """
    layout = initial_layout = _get_partition_layout(lake.silver)
    # Compaction reduces the total size, so a month may drop below the target and need another pass.
    while to_compact := {
        month: parts
        for month, all_parts in layout.items()
        if (parts := _select_partitions_to_compact(all_parts, target_bytes))
    }:
        _compact_partitions(lake, to_compact, target_bytes)
        layout = _get_partition_layout(lake.silver)
    lake.silver.release_replaced(grace_seconds)
    file_counts = [
        (month, _files(initial_layout[month]), _files(layout[month]))
        for month in layout
    ]
    file_counts = create_small_dataframe(
        lake.spark,
        file_counts,
        build_schema(year_month=TEXT, files_before=LONG, files_after=LONG),
    )
    monthly_stats = (
        lake.silver.read()
        .groupBy("year_month")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("job_id").alias("postings"),
            F.max("extracted_at").alias("last_extracted_at"),
        )
    )
    return join_null_safe(monthly_stats, file_counts, ["year_month"])


def _get_partition_layout(silver: Table) -> PartitionLayout:
    partitions = silver.data_files().groupBy(*silver.partition_by)
    layout = defaultdict(list)
    for partition in partitions.agg(
        F.count("*").alias("files"), F.sum("file_size").alias("bytes")
    ).collect():
        layout[partition.year_month].append(partition)
    return layout


def _files(partitions: list[Row]) -> int:
    return sum(partition.files for partition in partitions)


def _count_full_files(partitions: list[Row], target_bytes: int) -> int:
    return sum(partition.bytes for partition in partitions) // target_bytes


def _select_partitions_to_compact(
    partitions: list[Row], target_bytes: int
) -> list[Row]:
    """Select partitions whose files average under half the target, or all if the month is below the target."""
    if _count_full_files(partitions, target_bytes):
        partitions = [
            partition
            for partition in partitions
            if 2 * partition.bytes < partition.files * target_bytes
        ]
    return partitions if _files(partitions) > 1 else []


def _compact_partitions(
    lake: Lakehouse, to_compact: PartitionLayout, target_bytes: int
) -> None:
    """Rewrite the partitions in `to_compact`, streaming rows through one task per output file."""
    target_file_counts = {
        month: max(_count_full_files(partitions, target_bytes), 1)
        for month, partitions in to_compact.items()
    }
    source_partitions = [
        (partition[LOAD_ID], month)
        for month, partitions in to_compact.items()
        for partition in partitions
    ]
    *task_offsets, num_tasks = accumulate(target_file_counts.values(), initial=0)
    plan_rows = zip(target_file_counts, target_file_counts.values(), task_offsets)
    plan = F.broadcast(
        create_small_dataframe(
            lake.spark,
            plan_rows,
            build_schema(year_month=TEXT, _files=LONG, _first=LONG),
        )
    )
    df = join_null_safe(
        lake.silver.read_partitions(source_partitions), plan, ["year_month"]
    )
    partition_id = (
        F.col("_first") + F.pmod(F.xxhash64("job_id", "extracted_at"), "_files")
    ).cast("int")
    load_id = f"compacted-{len(lake.silver.loads())}"
    df = (
        df.repartitionById(num_tasks, partition_id)
        .drop("_files", "_first")
        .withColumn(LOAD_ID, F.lit(load_id))
    )
    load_metadata = {load_id: {}}
    for source_load_id, month in source_partitions:
        metadata = load_metadata.setdefault(
            source_load_id, dict(lake.silver.note(source_load_id))
        )
        metadata["merged_months"] = list({*metadata.get("merged_months", ()), month})
    lake.silver.replace_partitions(
        df, source_partitions, rebalance=False, notes=load_metadata
    )
    log.info(
        "Merged %s partitions of %s months into %s.",
        len(source_partitions),
        len(target_file_counts),
        load_id,
    )

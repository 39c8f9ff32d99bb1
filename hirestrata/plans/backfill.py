"""Backfill Silver by replaying Bronze history as one incremental run per extraction month.

Running the months sequentially would scan Bronze once per month. Instead, the high-water marks of all runs are
computed together from three narrow columns and written to the run log. Once the marks are known, the runs are
independent and a single pass over Bronze produces all their rows. Each run is still a separate load.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hirestrata.functions.times import (
    month_range,
    shift_month,
    utc_timestamp_literal,
    format_year_month,
)
from hirestrata.functions.titles import has_usable_title
from hirestrata.operators.dedup import keep_first
from hirestrata.plans import silver
from hirestrata.schemas import LONG, TEXT, UTC_TIMESTAMP, build_schema
from hirestrata.scratch import staging
from hirestrata.sources.inputs import create_small_dataframe
from hirestrata.sources.lakehouse import Lakehouse
from hirestrata.sources.tables import LOAD_ID, Table, isin_null_safe

MONTHS_PER_WRITE = 36

RUN_LOG_SCHEMA = build_schema(
    run_month=TEXT,
    mark_before=UTC_TIMESTAMP,
    rows_read=LONG,
    rows_appended=LONG,
    mark_after=UTC_TIMESTAMP,
)
_LOAD_PREFIX = "backfill-"
_PLANNED_RUN_SCHEMA = build_schema(RUN_LOG_SCHEMA, silver_load=TEXT)
_RUN_READS_SCHEMA = build_schema(
    extracted_month=TEXT, run_month=TEXT, mark_before=UTC_TIMESTAMP
)

# Maps each run month, in chronological order, to the high-water mark that the run starts from.
HighWaterMarks = dict[str, datetime]


def backfill(lake: Lakehouse, months_per_write: int = MONTHS_PER_WRITE) -> None:
    """Backfill every month not yet in the run log. When resuming, only the unfinished loads are written."""
    logged = _log_table(lake).read().orderBy("run_month").collect()
    mark = logged[-1].mark_after if logged else silver.get_high_water_mark(lake)
    planned = _plan_runs(
        silver.read_bronze_after(lake, mark),
        mark,
        logged[-1].run_month if logged else "",
    )
    if planned:
        _log_table(lake).append(
            create_small_dataframe(lake.spark, planned, _PLANNED_RUN_SCHEMA),
            planned[0].silver_load,
        )
    pending_loads = _unfinished_loads(lake, logged + planned)
    if not pending_loads:
        return
    marks = {
        run.run_month: run.mark_before
        for run in logged + planned
        if run.silver_load in pending_loads
    }
    run_inputs = _rows_by_run(
        silver.read_bronze_after(lake, min(marks.values())), marks
    )
    deduped = keep_first(run_inputs, ["run_month", "job_id"], ["extracted_at"])
    df = silver.with_processed_at(silver.label(deduped)).withColumn(
        LOAD_ID, F.concat(F.lit(_LOAD_PREFIX), "run_month")
    )
    with staging(lake.spark) as stage:
        if len(pending_loads) > months_per_write:
            df = stage(df.hint("rebalance", LOAD_ID).sortWithinPartitions(LOAD_ID))
        for offset in range(0, len(pending_loads), months_per_write):
            notes = {
                load_id: {}
                for load_id in pending_loads[offset : offset + months_per_write]
            }
            lake.silver.replace_partitions(
                df.filter(isin_null_safe(LOAD_ID, notes)).drop("run_month"), notes=notes
            )


def run_log(lake: Lakehouse) -> DataFrame:
    """Return one row for each monthly run that has been committed to Silver."""
    planned = _log_table(lake).read()
    pending_loads = _unfinished_loads(lake, planned.collect())
    if pending_loads:
        planned = planned.filter(F.col("silver_load") < pending_loads[0])
    return planned.select(*RUN_LOG_SCHEMA.names)


def _log_table(lake: Lakehouse) -> Table:
    return lake.table("silver", "backfill_log", _PLANNED_RUN_SCHEMA, [LOAD_ID])


def _unfinished_loads(lake: Lakehouse, runs: Iterable[Row]) -> list[str]:
    return sorted(
        {run.silver_load for run in runs if run.rows_appended} - lake.silver.loads()
    )


def _plan_runs(bronze: DataFrame, mark: datetime, last_run_month: str) -> list[Row]:
    """Build the run log rows for the months after `last_run_month`.

    A run's high-water mark is the latest extraction time appended by earlier runs. The marks are found by
    fixed-point iteration, starting from each month's latest row with a usable title. Each pass evaluates all runs
    at once and refines the marks until they converge. It finalizes at least one more run, and one pass is usually
    enough.
    """
    by_month = bronze.filter(silver.extracted_after(mark)).groupBy(
        format_year_month("extracted_at")
    )
    latest_usable = dict(
        by_month.agg(F.max(F.when(has_usable_title(), F.col("extracted_at")))).collect()
    )
    months = sorted(month for month in latest_usable if month > last_run_month)
    marks, previous_marks, metrics = _marks(mark, months, latest_usable), {}, {}
    while marks != previous_marks:
        previous_marks, metrics = marks, _compute_run_metrics(bronze, marks)
        marks = _marks(
            mark,
            months,
            {month: run_metrics.latest for month, run_metrics in metrics.items()},
        )
    return [
        Row(
            run_month=month,
            mark_before=marks[month],
            rows_read=metrics[month].rows_read,
            rows_appended=metrics[month].rows_appended,
            mark_after=metrics[month].latest or marks[month],
            silver_load=_LOAD_PREFIX + month,
        )
        for month in months
    ]


def _marks(
    mark: datetime, months: list[str], latest_appended: Mapping[str, datetime | None]
) -> HighWaterMarks:
    marks = {}
    for month in months:
        marks[month] = mark
        mark = latest_appended[month] or mark
    return marks


def _compute_run_metrics(bronze: DataFrame, marks: HighWaterMarks) -> dict[str, Row]:
    """Return each run's read and appended row counts and its latest appended extraction time."""
    first_usable = F.min(F.when(has_usable_title(), F.col("extracted_at")))
    job_metrics = (
        _rows_by_run(bronze, marks)
        .groupBy("run_month", "job_id")
        .agg(
            F.count("*").alias("copies"),
            F.when(first_usable == F.min("extracted_at"), first_usable).alias(
                "appended"
            ),
        )
    )
    run_metrics = job_metrics.groupBy("run_month").agg(
        F.sum("copies").alias("rows_read"),
        F.count("appended").alias("rows_appended"),
        F.max("appended").alias("latest"),
    )
    return {run.run_month: run for run in run_metrics.collect()}


def _rows_by_run(bronze: DataFrame, marks: HighWaterMarks) -> DataFrame:
    """Return each Bronze row once per run that reads it. Rows dropped at the end of a month are read again."""
    reads = [
        (month, run_month, mark)
        for run_month, mark in marks.items()
        for month in month_range(f"{mark:%Y-%m}", run_month)
    ]
    run_lookup = F.broadcast(
        create_small_dataframe(bronze.sparkSession, reads, _RUN_READS_SCHEMA)
    )
    end = utc_timestamp_literal(f"{shift_month(max(marks), 1)}-01")
    return (
        bronze.filter(
            silver.extracted_after(min(marks.values())) & (F.col("extracted_at") < end)
        )
        .withColumn("extracted_month", format_year_month("extracted_at"))
        .join(run_lookup, "extracted_month")
        .filter(F.col("extracted_at") > F.col("mark_before"))
        .drop("extracted_month", "mark_before")
    )

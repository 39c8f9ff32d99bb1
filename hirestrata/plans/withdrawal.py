"""Remove postings from faulty extraction runs from Silver and Gold. Bronze retains them for auditing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirestrata.operators.joins import semi_join_on_key, anti_join_on_key
from hirestrata.plans import gold, silver
from hirestrata.plans.reclassify import apply_published_labels
from hirestrata.schemas import BOOLEAN, TEXT, UTC_TIMESTAMP, build_schema
from hirestrata.scratch import staging
from hirestrata.sources.inputs import create_small_dataframe
from hirestrata.sources.lakehouse import Lakehouse
from hirestrata.sources.tables import LOAD_ID, Table

# Change log record: a Silver row that a withdrawal deleted, or inserted if `is_new`.
CHANGE_SCHEMA = build_schema(
    is_new=BOOLEAN,
    job_id=TEXT,
    extracted_at=UTC_TIMESTAMP,
    title_clean=TEXT,
    **dict.fromkeys(gold.GRAIN, TEXT),
)


def withdraw(lake: Lakehouse, start: str, end: str) -> DataFrame:
    """Withdraw rows extracted from `start` (inclusive) to `end` (exclusive) and return the affected postings.

    Each posting's `outcome` is 'removed', 'replaced' (by a record from another run) or 'recovered' (the withdrawn
    record had an invalid title and masked a valid one). The period is persisted first, so no later run, stream or
    rebuild reintroduces the rows. Only months with changed rows are rewritten. The operation is idempotent: rerun it
    after an interruption; once it has completed, rerunning changes nothing.
    """
    period = datetime.fromisoformat(start), datetime.fromisoformat(end)
    if period[0] >= period[1]:
        raise ValueError("A period must start before it ends.")
    load_id = "withdrawn-{:%Y%m%dT%H%M%S.%f}-{:%Y%m%dT%H%M%S.%f}".format(*period)
    silver.withdrawn_periods(lake).append(
        create_small_dataframe(lake.spark, [period], silver.PERIOD_SCHEMA), load_id
    )
    if load_id not in lake.silver.loads():
        _correct_silver(lake, period, load_id)
    changes = withdrawal_log_table(lake).read_load(load_id)
    gold.refresh_months(
        lake,
        gold.get_affected_months(apply_published_labels(lake, changes)),
        load_id=load_id,
    )
    return _summarize_changes(changes)


def withdrawal_log_table(lake: Lakehouse) -> Table:
    """Return the table that logs the Silver rows deleted and inserted by each withdrawal."""
    return lake.table("silver", "withdrawal_log", CHANGE_SCHEMA, [LOAD_ID])


def _correct_silver(
    lake: Lakehouse, period: tuple[datetime, datetime], load_id: str
) -> None:
    """Delete the period's rows and backfill each ID left without a row from its earliest remaining Bronze record.

    Unprocessed Bronze records are left for the next run, since using them would advance its high-water mark.
    """
    in_period = silver.extracted_within(*period)
    with staging(lake.spark) as stage:
        withdrawn_bronze = lake.bronze.read_partitions(
            lake.bronze.stamped_between(*period)
        ).filter(in_period)
        withdrawn_ids = stage(withdrawn_bronze.select("job_id").distinct())
        unaffected_ids = stage(
            semi_join_on_key(
                lake.silver.read().filter(~in_period).select("job_id"),
                withdrawn_ids,
                "job_id",
            )
        )
        backfill_ids = stage(anti_join_on_key(withdrawn_ids, unaffected_ids, "job_id"))
        processed_bronze = silver.as_of(
            silver.read_bronze_after(lake, silver.INITIAL_HIGH_WATER_MARK),
            silver.read_until(lake),
        )
        replacements = stage(
            silver.with_processed_at(
                silver.transform_to_silver(
                    semi_join_on_key(processed_bronze, backfill_ids, "job_id")
                )
            )
        )
        deleted = lake.silver.read_partitions(
            lake.silver.stamped_between(*period)
        ).filter(in_period)
        affected_partitions = list(
            map(tuple, deleted.select(*lake.silver.partition_by).distinct().collect())
        )

        load_id_col = F.lit(load_id).alias(LOAD_ID)
        change_sets = (
            df.withColumn("is_new", F.lit(is_new))
            for is_new, df in ((False, deleted), (True, replacements))
        )
        changes = DataFrame.union(
            *(df.select(*CHANGE_SCHEMA.names, load_id_col) for df in change_sets)
        )
        withdrawal_log_table(lake).replace_partitions(changes)
        remaining = lake.silver.read_partitions(affected_partitions).filter(~in_period)
        corrected = replacements.withColumn(LOAD_ID, load_id_col).unionByName(
            remaining, allowMissingColumns=True
        )
        lake.silver.replace_partitions(
            corrected,
            affected_partitions,
            notes={load_id: {"read_until": str(silver.read_until(lake))}},
        )


def _summarize_changes(changes: DataFrame) -> DataFrame:
    postings = changes.groupBy("job_id").agg(
        F.expr("min(extracted_at) FILTER (WHERE NOT is_new) AS old_extracted_at"),
        F.expr("min(extracted_at) FILTER (WHERE is_new) AS new_extracted_at"),
        F.max(F.struct("is_new", *gold.GRAIN)).alias("row"),
    )
    outcome = F.when(F.isnull("new_extracted_at"), "removed").when(
        F.isnull("old_extracted_at"), "recovered"
    )
    timestamp_columns = "old_extracted_at", "new_extracted_at"
    return postings.select(
        "job_id",
        outcome.otherwise("replaced").alias("outcome"),
        *timestamp_columns,
        "row.*",
    ).drop("is_new")

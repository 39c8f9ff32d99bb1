"""Silver layer: one cleaned and labelled row per posting."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirestrata.functions.text import (
    extract_city,
    mentions_remote,
    normalize_company_name,
)
from hirestrata.functions.times import utc_timestamp_literal, format_year_month
from hirestrata.functions.titles import (
    classify_capability,
    has_usable_title,
    classify_seniority,
)
from hirestrata.operators.dedup import keep_first, keep_first_in_place
from hirestrata.operators.joins import join_null_safe, semi_join_on_key
from hirestrata.schemas import (
    BRONZE_SCHEMA,
    TEXT,
    UTC_TIMESTAMP,
    build_schema,
    require_schema,
)
from hirestrata.scratch import cached, materialize
from hirestrata.sources.lakehouse import Lakehouse
from hirestrata.sources.tables import LOAD_ID, LoadConflictError, Table

log = logging.getLogger(__name__)

# The high-water mark of an empty Silver table. Extraction timestamps at or before it are considered invalid.
INITIAL_HIGH_WATER_MARK = datetime(2000, 1, 1)

FULL_LOAD_ID = "full"
ROWS_THAT_FILL_MONTHLY_FILES = 500_000
REJECT_SCHEMA = build_schema(BRONZE_SCHEMA, reason=TEXT)
PERIOD_SCHEMA = build_schema(start=UTC_TIMESTAMP, end=UTC_TIMESTAMP)


@dataclass(frozen=True)
class SilverReport:
    """Metrics for a Silver run: starting high-water mark, Bronze rows read and rows written per capability domain."""

    mark: datetime
    rows_read: int = 0
    domains: dict[str, int] = field(default_factory=dict)

    @property
    def rows_written(self) -> int:
        """Total rows written across all domains."""
        return sum(self.domains.values())


def extracted_after(mark: datetime | str) -> Column:
    """Return a predicate for rows extracted strictly after `mark`."""
    return F.col("extracted_at") > utc_timestamp_literal(mark)


def extracted_within(start: datetime | str, end: datetime | str) -> Column:
    """Return a predicate for rows extracted between `start` (inclusive) and `end` (exclusive)."""
    return (F.col("extracted_at") >= utc_timestamp_literal(start)) & (
        F.col("extracted_at") < utc_timestamp_literal(end)
    )


def as_of(postings: DataFrame, cutoff: datetime | str) -> DataFrame:
    """Return the rows extracted at or before `cutoff`."""
    return postings.filter(~extracted_after(cutoff))


def deduplicate_postings(
    bronze: DataFrame, mark: datetime = INITIAL_HIGH_WATER_MARK
) -> DataFrame:
    """Keep the earliest record per id among rows extracted after `mark`. Null ids are treated as one key."""
    return keep_first(
        bronze.filter(extracted_after(mark)), ["job_id"], ["extracted_at"]
    )


def label(postings: DataFrame) -> DataFrame:
    """Drop postings with an invalid title and add Silver's derived columns."""
    valid_postings = postings.filter(has_usable_title()).withColumn(
        "title_clean", F.lower("job_title")
    )
    return valid_postings.withColumns(
        {
            "company_clean": normalize_company_name("company_name_searched"),
            "city": extract_city("location"),
            "year": F.year("created"),
            "month": F.month("created"),
            "year_month": format_year_month("created"),
            "seniority": classify_seniority("title_clean"),
            "is_remote": mentions_remote("job_title", "location"),
            "capability_domain": classify_capability("title_clean"),
        }
    )


def transform_to_silver(
    bronze: DataFrame, mark: datetime = INITIAL_HIGH_WATER_MARK
) -> DataFrame:
    """Deduplicate Bronze rows, then label them. An id is dropped if its earliest record has an invalid title."""
    return label(deduplicate_postings(bronze, mark))


def domain_breakdown(silver: DataFrame) -> DataFrame:
    """Count postings per capability domain, largest first. A growing 'other' count indicates gaps in the rules."""
    return (
        silver.groupBy("capability_domain")
        .agg(F.count("*").alias("postings"))
        .orderBy(F.desc("postings"))
    )


def get_high_water_mark(lake: Lakehouse) -> datetime:
    """Return Silver's latest extraction timestamp. An unreadable table raises rather than being treated as empty."""
    return lake.silver.last_stamp() or INITIAL_HIGH_WATER_MARK


def read_until(lake: Lakehouse) -> datetime:
    """Return the latest extraction timestamp read by any run.

    This exceeds the high-water mark if the latest rows were dropped.
    """
    read_timestamps = (
        lake.silver.note(load_id).get("read_until") for load_id in lake.silver.loads()
    )
    return max(
        [
            get_high_water_mark(lake),
            *map(datetime.fromisoformat, filter(None, read_timestamps)),
        ]
    )


def withdrawn_periods(lake: Lakehouse) -> Table:
    """Return the table of extraction periods [`start`, `end`) whose Bronze rows all jobs must exclude."""
    return lake.table("silver", "withdrawn_periods", PERIOD_SCHEMA, [LOAD_ID])


def is_withdrawn(lake: Lakehouse) -> Column:
    """Return a predicate for rows extracted in one of the `withdrawn_periods`."""
    periods = (
        withdrawn_periods(lake).read().collect()
        if lake.has_table("silver", "withdrawn_periods")
        else []
    )
    return reduce(
        or_,
        (extracted_within(period.start, period.end) for period in periods),
        F.lit(False),
    )


def rebuild(lake: Lakehouse) -> SilverReport:
    """Reprocess all of Bronze and atomically overwrite Silver.

    See `_prepare_write` for how large loads avoid a full shuffle.
    """
    rows_read = lake.bronze.row_count()
    postings, rebalance = _prepare_write(
        read_bronze_after(lake, INITIAL_HIGH_WATER_MARK),
        INITIAL_HIGH_WATER_MARK,
        rows_read,
    )
    metadata = _build_load_metadata(
        INITIAL_HIGH_WATER_MARK, rows_read, lake.bronze.last_stamp()
    )
    lake.silver.replace_all(
        postings.withColumn(LOAD_ID, F.lit(FULL_LOAD_ID)),
        rebalance,
        {FULL_LOAD_ID: metadata},
    )
    return _build_report(lake, FULL_LOAD_ID, INITIAL_HIGH_WATER_MARK, rows_read)


def run_incremental(
    lake: Lakehouse, load_id: str, delivery: DataFrame | None = None
) -> SilverReport:
    """Append the rows from Bronze, or from `delivery`, that were extracted after Silver's high-water mark.

    Existing Silver files and older Bronze loads are not scanned. Rows are deduplicated within the run only. Column
    names are case-insensitive, and new columns are added through schema evolution. Rerunning a committed `load_id`
    only reports its counts again, or raises `LoadConflictError` if there are now rows that no run has read.
    """
    mark = get_high_water_mark(lake)
    if delivery is None:
        new_rows = read_bronze_after(lake, mark)
    else:
        delivery = require_schema(
            delivery.toDF(*map(str.lower, delivery.columns)), BRONZE_SCHEMA
        )
        new_rows = delivery.filter(extracted_after(mark) & ~is_withdrawn(lake))
    rows_read, max_extracted_at = new_rows.agg(
        F.count("*"), F.max("extracted_at")
    ).first()
    if load_id in lake.silver.loads():
        metadata = lake.silver.note(load_id)
        has_unprocessed_rows = max_extracted_at and (
            max_extracted_at > read_until(lake)
            if delivery is None
            else str(max_extracted_at) != metadata.get("read_until")
        )
        if has_unprocessed_rows or "mark" not in metadata:
            raise LoadConflictError(lake.silver, load_id)
        log.info(
            "Silver load %s was finished before; nothing is appended again.", load_id
        )
        return _build_report(
            lake,
            load_id,
            datetime.fromisoformat(metadata["mark"]),
            metadata["rows_read"],
        )
    if rows_read:
        postings, rebalance = _prepare_write(new_rows, mark, rows_read)
        lake.silver.append(
            postings,
            load_id,
            rebalance=rebalance,
            **_build_load_metadata(mark, rows_read, max_extracted_at),
        )
    else:
        lake.silver.widen(new_rows)
    return _build_report(lake, load_id, mark, rows_read)


def read_bronze_after(lake: Lakehouse, mark: datetime) -> DataFrame:
    """Read Bronze rows extracted after `mark`, excluding withdrawn rows. Loads with no later timestamps are pruned."""
    partitions = lake.bronze.stamped_between(mark + timedelta(microseconds=1))
    return lake.bronze.read_partitions(partitions).filter(
        extracted_after(mark) & ~is_withdrawn(lake)
    )


def catch_up(lake: Lakehouse, load_id: str) -> SilverReport:
    """Append all postings missing from Silver, including late-arriving rows below the high-water mark.

    The tables are compared by id alone; full rows are shuffled only for the missing ids.
    """
    mark = get_high_water_mark(lake)
    bronze = read_bronze_after(lake, INITIAL_HIGH_WATER_MARK)
    silver_ids = lake.silver.read().select("job_id")
    all_ids = bronze.select("job_id", F.lit(False).alias("stored")).unionByName(
        silver_ids.withColumn("stored", F.lit(True))
    )
    missing_ids = materialize(
        all_ids.groupBy("job_id")
        .agg(F.max("stored").alias("stored"))
        .filter("NOT stored")
    )
    with cached(semi_join_on_key(bronze, missing_ids, "job_id")) as candidates:
        rows_read = candidates.count()
        postings = transform_to_silver(candidates)
        if not postings.isEmpty():
            lake.silver.append(with_processed_at(postings), load_id)
    return _build_report(lake, load_id, mark, rows_read)


def rejects(bronze: DataFrame, withdrawn: Column | None = None) -> DataFrame:
    """Return the Bronze rows dropped by `transform_to_silver`, each with its `reason`. Requires an `origin` column.

    A row-number window would send all rows of a skewed id to one task. Instead, an aggregation picks the record
    to retain for each duplicated id, and the result is joined back, which Spark can do as a skew or broadcast join.
    """
    has_valid_timestamp = extracted_after(INITIAL_HIGH_WATER_MARK)
    withdrawn = F.lit(False) if withdrawn is None else withdrawn
    retained_origins = (
        bronze.filter(has_valid_timestamp & ~withdrawn)
        .groupBy("job_id")
        .agg(
            F.min(F.struct("extracted_at", "origin"))["origin"].alias("survivor"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    reason = (
        F.when(~has_valid_timestamp, "too_old")
        .when(withdrawn, "withdrawn")
        .when(F.col("origin") != F.col("survivor"), "repeat")
        .when(F.col("job_title").isNull(), "null_title")
        .when(~has_usable_title(), "short_title")
    )
    rows_with_reason = join_null_safe(
        bronze, retained_origins, ["job_id"], "left"
    ).withColumn("reason", reason)
    return rows_with_reason.filter(F.col("reason").isNotNull()).select(
        *REJECT_SCHEMA.names
    )


def quarantine_rejects(lake: Lakehouse) -> Table:
    """Overwrite the quarantine table with the Bronze rows excluded from Silver and return the table."""
    quarantine = lake.table("silver", "rejects", REJECT_SCHEMA)
    quarantine.replace_all(rejects(lake.bronze.read(origin=True), is_withdrawn(lake)))
    return quarantine


def with_processed_at(silver: DataFrame) -> DataFrame:
    """Add the current timestamp as the `processed_at` audit column."""
    return silver.withColumn("processed_at", F.current_timestamp())


def _prepare_write(
    new_rows: DataFrame, mark: datetime, rows_read: int
) -> tuple[DataFrame, bool]:
    """Transform Bronze rows extracted after `mark`; return the Silver rows and whether to rebalance on write.

    Small loads are rebalanced by month. Loads large enough to produce well-sized monthly files keep their input
    partitioning, and only rows with duplicate ids are shuffled.
    """
    if rows_read < ROWS_THAT_FILL_MONTHLY_FILES:
        return with_processed_at(transform_to_silver(new_rows, mark)), True
    return (
        with_processed_at(
            label(keep_first_in_place(new_rows, ["job_id"], ["extracted_at"]))
        ),
        False,
    )


def _build_load_metadata(
    mark: datetime, rows_read: int, max_extracted_at: datetime | None
) -> dict[str, object]:
    return {
        "mark": str(mark),
        "rows_read": rows_read,
        "read_until": max_extracted_at and str(max_extracted_at),
    }


def _build_report(
    lake: Lakehouse, load_id: str, mark: datetime, rows_read: int
) -> SilverReport:
    counts = (
        lake.silver.read_load(load_id).groupBy("capability_domain").count().collect()
    )
    report = SilverReport(
        mark, rows_read, dict(sorted(counts, key=lambda row: -row["count"]))
    )
    log.info("Silver load %s: %s", load_id, report)
    return report

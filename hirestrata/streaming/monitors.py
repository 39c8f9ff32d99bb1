"""Streaming aggregations over postings and API responses.

Rows are deduplicated across micro-batches using streaming state. There is no watermark, because postings are fetched
up to a year after creation and all of them must be counted. See `deliveries.start` for `every`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirestrata.functions.text import normalize_company_name
from hirestrata.functions.times import truncate_to_week
from hirestrata.functions.titles import classify_capability, has_usable_title
from hirestrata.operators.dedup import deduplicate_within_batches
from hirestrata.operators.sessions import merge_slots, aggregate_session_slots
from hirestrata.schemas import LONG, TEXT, UTC_TIMESTAMP, build_schema
from hirestrata.sources.lakehouse import Lakehouse
from hirestrata.sources.pages import ID_ONLY_SCHEMA, PAGE_KEY, parse_pages
from hirestrata.sources.tables import LOAD_ID, Table
from hirestrata.streaming import deliveries

PERIOD_DAYS = 28
INACTIVITY_DAYS = 7
HEALTH_INTERVAL = "10 minutes"
PAGE_STATES = ("failed", "malformed", "empty", "good")

SLIDING_DEMAND = build_schema(
    period_start=UTC_TIMESTAMP,
    period_end=UTC_TIMESTAMP,
    capability_domain=TEXT,
    postings=LONG,
)
FETCH_HEALTH = build_schema(
    interval_start=UTC_TIMESTAMP,
    responses=LONG,
    **{f"{state}_pages": LONG for state in PAGE_STATES},
    postings=LONG,
)
_EVENT = build_schema(created=UTC_TIMESTAMP)
_PARTIAL_BURST = build_schema(
    company_clean=TEXT, slot=LONG, first=_EVENT, last=_EVENT, events=LONG
)


def start_sliding_demand(
    lake: Lakehouse, postings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count distinct postings per capability domain over four-week sliding windows that start every Monday.

    State holds one row per ID and domain, with its weeks and the micro-batches they arrived in. Each micro-batch
    increments the stored counts only for windows in which an ID has not been counted yet.
    """
    valid_df = (
        _filter_valid_postings(postings)
        .filter(has_usable_title())
        .withColumn("title_clean", F.lower("job_title"))
    )
    # In a streaming query this is the micro-batch timestamp, which stays the same on replay.
    batch_ts = F.current_timestamp().alias("delivery")
    occurrence = F.struct(
        truncate_to_week("created").cast("date").alias("week"), "delivery"
    )
    by_posting = valid_df.select("*", batch_ts).groupBy(
        "job_id", classify_capability("title_clean").alias("capability_domain")
    )
    updates_df = by_posting.agg(F.collect_set(occurrence).alias("seen")).select(
        "*", batch_ts
    )

    def build_window_starts_sql(occurrences_sql: str) -> str:
        starts_sql = (
            f"sequence(one.week - {PERIOD_DAYS - 7}, one.week, INTERVAL 7 DAYS)"
        )
        return f"flatten(transform({occurrences_sql}, one -> {starts_sql}))"

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        table = sliding_demand(lake)
        if load_id in table.loads():
            return _consume_batch(batch_df)
        previous_starts_sql = build_window_starts_sql(
            "filter(seen, one -> one.delivery != delivery)"
        )
        increments_df = batch_df.selectExpr(
            "*",
            f"explode(array_except({build_window_starts_sql('seen')}, {previous_starts_sql})) AS start",
        )
        increments_df = increments_df.selectExpr(
            "CAST(start AS timestamp_ntz)",
            f"CAST(start + {PERIOD_DAYS} AS timestamp_ntz)",
            "capability_domain",
            "1L",
        )
        by_window = (
            table.read()
            .union(increments_df)
            .groupBy("period_start", "period_end", "capability_domain")
        )
        counts_df = by_window.agg(F.sum("postings").alias("postings"))
        table.replace_all(counts_df, notes={load_id: {}})

    return deliveries.start(
        lake, "sliding-demand", updates_df, write_batch, every, output_mode="update"
    )


def sliding_demand(lake: Lakehouse) -> Table:
    """Return the table of counts maintained by `start_sliding_demand`."""
    return lake.table("gold", "sliding_demand", SLIDING_DEMAND)


def start_fetch_health(
    lake: Lakehouse, pages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count failed, malformed, empty and good responses, and their postings, per ten-minute window of fetch time."""
    page_states_df = parse_pages(pages, ID_ONLY_SCHEMA).select(
        *PAGE_KEY, "fetched_at", "page_state", F.size("results").alias("size")
    )
    counts_df = (
        deduplicate_within_batches(page_states_df)
        .dropDuplicates(list(PAGE_KEY))
        .groupBy(F.window("fetched_at", HEALTH_INTERVAL))
        .agg(
            F.count("*").alias("responses"),
            *(
                F.count_if(F.col("page_state") == state).alias(f"{state}_pages")
                for state in PAGE_STATES
            ),
            F.sum("size").alias("postings"),
        )
        .withColumn("interval_start", F.col("window.start"))
    )
    return _start_overwrite_query(
        lake, "fetch-health", counts_df.drop("window"), fetch_health(lake), every
    )


def fetch_health(lake: Lakehouse) -> Table:
    """Return the table of counts maintained by `start_fetch_health`."""
    return lake.table("bronze", "fetch_health", FETCH_HEALTH)


def start_hiring_bursts(
    lake: Lakehouse, postings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Write weekly partial aggregates of each company's postings for `hiring_bursts`.

    A session window would send all postings for a hot company key through one task. Weekly slots are pre-aggregated
    before the shuffle, and a late posting just adds another partial aggregate.
    """
    company = normalize_company_name("company_name_searched").alias("company_clean")
    events_df = deduplicate_within_batches(
        _filter_valid_postings(postings).select(company, "job_id", "created")
    ).dropDuplicates()

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        if load_id in burst_parts(lake).loads():
            return _consume_batch(batch_df)
        burst_parts(lake).append(
            aggregate_session_slots(
                batch_df, ["company_clean"], ["created"], INACTIVITY_DAYS
            ),
            load_id,
        )

    return deliveries.start(lake, "hiring-bursts", events_df, write_batch, every)


def hiring_bursts(lake: Lakehouse) -> DataFrame:
    """Sessionize the postings streamed so far into hiring bursts per company, using a one-week inactivity gap."""
    bursts_df = merge_slots(
        burst_parts(lake).read(), ["company_clean"], "created", INACTIVITY_DAYS
    )
    return bursts_df.selectExpr(
        "company_clean",
        "first.created AS burst_start",
        "last.created AS burst_end",
        "events AS postings",
    )


def burst_parts(lake: Lakehouse) -> Table:
    """Return the table of partial aggregates: each micro-batch's new postings per company and week."""
    return lake.table("gold", "hiring_burst_parts", _PARTIAL_BURST, [LOAD_ID])


def _consume_batch(batch_df: DataFrame) -> None:
    """Write an already committed micro-batch to the noop sink, since state only advances when a batch is read."""
    batch_df.write.format("noop").mode("append").save()


def _filter_valid_postings(postings: DataFrame) -> DataFrame:
    return postings.filter("job_id IS NOT NULL AND created IS NOT NULL")


def _start_overwrite_query(
    lake: Lakehouse, name: str, counts_df: DataFrame, table: Table, every: str | None
) -> StreamingQuery:
    """Overwrite `table` with all counts after each micro-batch. Its size is bounded by the number of time windows."""
    return deliveries.start(
        lake,
        name,
        counts_df,
        lambda df, _: table.replace_all(df),
        every,
        output_mode="complete",
    )

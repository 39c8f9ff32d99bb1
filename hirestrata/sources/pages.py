"""Parse the search API's JSON responses and flatten them into postings."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from hirestrata.functions.times import parse_iso_time
from hirestrata.functions.values import with_column_computed_once, parse_number
from hirestrata.operators.dedup import keep_first
from hirestrata.schemas import BOOLEAN, RESULT_ENTRY_SCHEMA, TEXT, build_schema

SEARCH_KEY = ("run_id", "company_name_searched")
PAGE_KEY = (*SEARCH_KEY, "page_no")
MAX_PAGES_PER_SEARCH = 10
MIN_HTTP_ERROR_STATUS = 400

# Parsing only the id lets the JSON reader skip an entry's long text fields.
ID_ONLY_SCHEMA = build_schema(id=TEXT)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}
# Keys of the JSON wrapper around a body. They are random so that no body can contain them and close the wrapper early.
_PAGES_KEY, _END_KEY = (f"{name}_{uuid.uuid4().hex}" for name in ("pages", "end"))


def parse_pages(
    pages_df: DataFrame, entry_schema: StructType = RESULT_ENTRY_SCHEMA
) -> DataFrame:
    """Add `page_state` ('failed', 'malformed', 'empty' or 'good') and `results`, empty unless the page is good.

    A valid body is parsed once. Only a body that does not match the schema is reparsed, to distinguish malformed
    JSON from a type mismatch, which affects only the mismatched value.
    """
    is_success = F.coalesce(F.col("http_status") < MIN_HTTP_ERROR_STATUS, F.lit(False))
    df = with_column_computed_once(
        pages_df,
        "_typed",
        F.when(is_success, _parse_wrapped_body(ArrayType(entry_schema))),
    )
    page = F.when(
        F.col("_typed.flaw").isNull(), _unwrap_page(F.col("_typed"))
    ).otherwise(_parse_entries_individually(entry_schema))
    df = with_column_computed_once(df, "_page", page)
    page_state = (
        F.when(~is_success, "failed")
        .when(F.col("_page").isNull(), "malformed")
        .when(F.array_size("_page.results") > 0, "good")
        .otherwise("empty")
    )
    results = F.coalesce(F.col("_page.results"), F.array())
    return df.withColumns({"page_state": page_state, "results": results}).drop(
        "_typed", "_page"
    )


def deduplicate_pages(pages_df: DataFrame) -> DataFrame:
    """Deduplicate by page key, keeping the earliest fetch."""
    return keep_first(pages_df, PAGE_KEY, ["fetched_at"])


def with_entry_counts(parsed_df: DataFrame) -> DataFrame:
    """Replace `results` with counts of all entries (`postings`) and of entries with a null id (`missing_ids`)."""
    without_id = F.filter("results", lambda entry: entry["id"].isNull())
    counts = {
        "postings": F.array_size("results").cast("long"),
        "missing_ids": F.array_size(without_id).cast("long"),
    }
    return parsed_df.withColumns(counts).drop("results")


def has_page_key() -> Column:
    """Return a predicate for rows with a page key. Corrupt landing zone records have none."""
    return F.col("page_no").isNotNull()


def is_unreadable() -> Column:
    """Return a predicate for failed or malformed pages, which are candidates for a retry."""
    return F.col("page_state").isin("failed", "malformed")


def resolve_pagination(
    pages_df: DataFrame, entry_schema: StructType = RESULT_ENTRY_SCHEMA
) -> DataFrame:
    """Return one row per search with `started_at`, `stop_reason` and `used` (consecutive good pages from page 1).

    At most ten pages are collected per search, and exact duplicates are removed before the only shuffle. If a run
    was fetched twice, the earliest fetch of each page is kept.
    """
    page_struct = F.struct("page_no", "fetched_at", "page_state", "results")
    page_within_limit = F.when(
        F.col("page_no").between(1, MAX_PAGES_PER_SEARCH), page_struct
    )
    deduplicated_pages = F.expr(
        "filter(landed, (page, at) -> NOT page.page_no <=> get(landed, at - 1).page_no)"
    )
    searches_df = (
        parse_pages(pages_df.filter(has_page_key()), entry_schema)
        .groupBy(*SEARCH_KEY)
        .agg(F.sort_array(F.collect_set(page_within_limit)).alias("landed"))
        .withColumn("pages", deduplicated_pages)
    )

    def count_consecutive_pages(acc: Column, page: Column) -> Column:
        return acc + (
            (page["page_no"] == acc + 1) & (page["page_state"] == "good")
        ).cast("int")

    used_page_count = F.col("run_length")
    next_page = F.get(
        F.filter("pages", lambda page: page["page_no"] == used_page_count + 1), 0
    )
    stop_reason = F.when(used_page_count == MAX_PAGES_PER_SEARCH, "limit").otherwise(
        F.coalesce(next_page["page_state"], F.lit("missing"))
    )
    return searches_df.withColumn(
        "run_length", F.aggregate("pages", F.lit(0), count_consecutive_pages)
    ).select(
        *SEARCH_KEY,
        F.get("pages", 0)["fetched_at"].alias("started_at"),
        stop_reason.alias("stop_reason"),
        F.slice("pages", 1, used_page_count).alias("used"),
    )


def explode_used_pages(searches_df: DataFrame) -> DataFrame:
    """Explode the `used` array from `resolve_pagination` into one row per page."""
    return searches_df.select("*", F.inline("used")).drop("used")


def flatten(parsed_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one typed row per result with its position in the run, the Bronze columns and `passthrough_cols`."""
    entry = F.col("entry")
    return parsed_df.select(
        "*", F.posexplode("results").alias("position", "entry")
    ).select(
        "run_id",
        "page_no",
        (F.col("position") + 1).alias("result_no"),
        "company_name_searched",
        entry["id"].alias("job_id"),
        entry["title"].alias("job_title"),
        entry["company"]["display_name"].alias("company"),
        entry["location"]["display_name"].alias("location"),
        "entry.description",
        parse_number(entry["salary_min"]).alias("salary_min"),
        parse_number(entry["salary_max"]).alias("salary_max"),
        "entry.contract_type",
        "entry.contract_time",
        entry["category"]["label"].alias("category"),
        parse_iso_time(entry["created"]).alias("created"),
        "entry.redirect_url",
        F.col("fetched_at").alias("extracted_at"),
        *passthrough_cols,
    )


def _parse_wrapped_body(results_type: DataType) -> Column:
    """Parse `body` inside a JSON wrapper. Spark stops after the first value and would otherwise miss trailing text."""
    wrapped = F.concat(
        F.lit(f'{{"{_PAGES_KEY}":['), F.col("body"), F.lit(f',{{"{_END_KEY}":true}}]}}')
    )
    page_schema = build_schema(results=results_type, **{_END_KEY: BOOLEAN})
    return F.from_json(
        wrapped,
        build_schema(flaw=TEXT, **{_PAGES_KEY: ArrayType(page_schema)}),
        _STRICT_JSON_OPTIONS,
    )


def _unwrap_page(wrapper: Column) -> Column:
    """Extract the page from a parsed wrapper; null unless the body was exactly one JSON object matching the schema."""
    elements = wrapper[_PAGES_KEY]
    return F.when(
        wrapper["flaw"].isNull() & F.get(elements, 1)[_END_KEY],
        F.get(elements, 0).dropFields(_END_KEY),
    )


def _parse_entries_individually(entry_schema: StructType) -> Column:
    """Parse each entry separately and return the page, or null if the body is not valid JSON.

    When read as strings, a JSON object and a string that encodes one are indistinguishable, so each entry's type
    is checked separately through its variant value.
    """
    is_valid = F.exists(
        F.array(_parse_wrapped_body(TEXT)),
        lambda wrapper: _unwrap_page(wrapper).isNotNull(),
    )
    raw_entries = F.get(_parse_wrapped_body(ArrayType(TEXT))[_PAGES_KEY], 0)["results"]
    variants = F.coalesce(
        F.try_variant_get(F.try_parse_json("body"), "$.results", "array<variant>"),
        F.array(),
    )

    def parse_entry(raw_entry: Column, variant: Column) -> Column:
        return F.when(
            ~F.schema_of_variant(variant).eqNullSafe("STRING"),
            F.from_json(raw_entry, entry_schema),
        )

    return F.when(
        is_valid,
        F.struct(F.zip_with(raw_entries, variants, parse_entry).alias("results")),
    )

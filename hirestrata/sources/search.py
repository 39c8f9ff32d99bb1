"""Fetch postings for every tracked company from the search API. Requests run on the executors."""

from __future__ import annotations

import json
import os
import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from hirestrata.schemas import PAGE_SCHEMA
from hirestrata.sources.landing import land_pages
from hirestrata.sources.pages import MIN_HTTP_ERROR_STATUS, MAX_PAGES_PER_SEARCH

PARALLEL_SEARCHES = 8
PAUSE_SECONDS = 0.1
TIMEOUT_SECONDS = 30

# Maps (company name, page number) to (HTTP status, body); both are None if no response was received.
RequestFn = Callable[[str, int], tuple[int | None, str | None]]


def fetch_run(
    tracked: DataFrame,
    url: str,
    landing: str,
    run_id: int,
    parallel_searches: int = PARALLEL_SEARCHES,
) -> None:
    """Search for every tracked company and append the responses to the landing zone.

    `url` is a template with `{company}` and `{page}` placeholders for the company name and page number.
    Environment variables written as `$NAME` are expanded, which keeps the API key off the command line.
    """
    request_fn = make_http_request_fn(os.path.expandvars(url))
    land_pages(fetch_pages(tracked, request_fn, run_id, parallel_searches), landing)


def fetch_pages(
    tracked: DataFrame,
    request_fn: RequestFn,
    run_id: int,
    parallel_searches: int = PARALLEL_SEARCHES,
    pause_seconds: float = PAUSE_SECONDS,
) -> DataFrame:
    """Paginate through each tracked company's search, up to and including the first page without results.

    At most `parallel_searches` requests run concurrently. Every action on the returned DataFrame resends the
    requests, so write it to the landing zone before any other use.
    """
    arrow_schema = to_arrow_schema(PAGE_SCHEMA)

    def has_results(status: int | None, body: str | None) -> bool:
        try:
            results = json.loads(body)["results"]
        except (KeyError, TypeError, ValueError):
            return False
        return (
            status is not None
            and status < MIN_HTTP_ERROR_STATUS
            and isinstance(results, list)
            and bool(results)
        )

    def fetch_company_pages(company: str) -> Iterator[dict]:
        for page_no in range(1, MAX_PAGES_PER_SEARCH + 1):
            time.sleep(pause_seconds)
            fetched_at = datetime.now(timezone.utc).replace(tzinfo=None)
            response = request_fn(company, page_no)
            yield dict(
                zip(
                    arrow_schema.names,
                    (run_id, company, page_no, fetched_at, *response),
                )
            )
            if not has_results(*response):
                return

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for company in batch["company_name"].to_pylist():
                yield pa.RecordBatch.from_pylist(
                    list(fetch_company_pages(company)), arrow_schema
                )

    companies_df = (
        tracked.select("company_name")
        .repartition(parallel_searches, "company_name")
        .distinct()
    )
    return companies_df.mapInArrow(fetch_partition, PAGE_SCHEMA)


def make_http_request_fn(
    url: str, timeout_seconds: float = TIMEOUT_SECONDS
) -> RequestFn:
    """Build a function that GETs `url`. It returns HTTP errors as responses and (None, None) on connection failure."""

    def send_request(company: str, page_no: int) -> tuple[int | None, str | None]:
        try:
            try:
                response = urlopen(
                    url.format(company=quote(company, safe=""), page=page_no),
                    timeout=timeout_seconds,
                )
            except HTTPError as error:
                response = error
            with response:
                # Schemes without a status code, such as `file:`, raise on failure, so default to 200.
                return response.status or 200, response.read().decode(errors="replace")
        except (HTTPException, OSError):
            return None, None

    return send_request

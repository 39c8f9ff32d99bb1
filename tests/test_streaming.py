"""Test that streams reach the same final state regardless of row order, batch boundaries or interruptions."""

from __future__ import annotations

from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest

from hirestrata.functions.values import nullify_nan
from hirestrata.plans import bronze, gold, medallion
from hirestrata.plans.queries import flatten_postings
from hirestrata.plans.trials import create_temp_lakehouse
from hirestrata.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from hirestrata.sources.inputs import input_path, read_input, stream_input
from hirestrata.sources.landing import land_pages, stream_landing
from hirestrata.streaming import layers, monitors
from tests.compare import assert_matches_sql, assert_same_rows, fetch_sql_rows, values
from tests.faults import simulate_restart, stop_while_publishing
from tests.rows import entry, make_page, pages, make_posting, postings


@pytest.fixture
def rough_stream(spark, odd_dir, tmp_path):
    """Stream an edge-case table in three random batches, restarting after each. The second is interrupted once."""

    def run(lake, input_name, start_query, get_interrupted_table):
        arrow_table = pq.read_table(input_path(odd_dir, input_name))
        source_dir = tmp_path / f"{input_name}.parquet"
        source_dir.mkdir()
        for batch_index, row_indices in enumerate(
            np.array_split(np.random.default_rng(5).permutation(len(arrow_table)), 3)
        ):
            pq.write_table(
                arrow_table.take(row_indices), source_dir / f"{batch_index}.parquet"
            )
            if batch_index == 1:
                with stop_while_publishing(get_interrupted_table(lake)):
                    start_query(
                        lake, stream_input(spark, tmp_path, input_name)
                    ).awaitTermination()
            else:
                start_query(
                    lake, stream_input(spark, tmp_path, input_name)
                ).awaitTermination()
            lake = simulate_restart(lake)
        return lake

    return run


def test_bronze_appends_one_complete_record_per_new_id(spark, odd_dir, rough_stream):
    lake = rough_stream(
        create_temp_lakehouse(spark, odd_dir),
        "api_pages",
        layers.start_bronze,
        lambda lake: lake.bronze,
    )
    source_rows = (
        nullify_nan(flatten_postings(spark, odd_dir))
        .select(*BRONZE_SCHEMA.names)
        .collect()
    )
    existing_ids = set(values(read_input(spark, odd_dir, "raw_job_postings"), "job_id"))
    appended_rows = (
        lake.bronze.read()
        .filter("load_id != 'history'")
        .select(*BRONZE_SCHEMA.names)
        .collect()
    )
    assert sorted(row.job_id for row in appended_rows) == sorted(
        {row.job_id for row in source_rows} - existing_ids - {None}
    )
    assert appended_rows and set(appended_rows) <= set(source_rows)

    missing_id_rows = (
        layers.get_missing_id_table(lake).read().select(*BRONZE_SCHEMA.names).collect()
    )
    assert set(missing_id_rows) == {row for row in source_rows if row.job_id is None}
    assert_same_rows(
        bronze.page_quarantine(lake).read().select("fetched_at", "body").distinct(),
        fetch_sql_rows(
            odd_dir,
            "SELECT fetched_at, body FROM ({{page_states}}) WHERE page_state IN ('failed', 'malformed')",
        ),
    )


def test_silver_and_gold_match_full_rebuild(lake, odd_dir, rough_stream):
    lake = rough_stream(
        lake, "raw_job_postings", layers.start_gold, lambda lake: lake.silver
    )
    assert_matches_sql(
        lake.silver.read().select(*SILVER_SCHEMA.names), odd_dir, "{{silver_build}}"
    )
    assert_matches_sql(lake.gold.read(), odd_dir, "{{gold_company_tech_mix}}")


def test_streams_run_end_to_end_from_landing_to_gold(spark, lake, tmp_path):
    postings(spark, make_posting("old")).write.parquet(f"{tmp_path}/archive")
    bronze.adopt_history(lake, f"{tmp_path}/archive")
    for run, job_count in ((1, 3), (2, 4)):
        land_pages(
            pages(spark, make_page([entry("old"), entry("both"), entry(run)], run=run)),
            f"{tmp_path}/landing",
        )
        layers.start_bronze(
            lake, stream_landing(spark, f"{tmp_path}/landing")
        ).awaitTermination()
        layers.start_gold(lake).awaitTermination()
        assert values(lake.gold.read(), "job_count") == [job_count]
        lake = simulate_restart(lake)


def test_upserting_earlier_version_moves_or_deletes_batch_loaded_posting(spark, lake):
    lake.bronze.append(
        postings(
            spark, make_posting("moved"), make_posting("removed", created="2026-02-01")
        ),
        "history",
    )
    medallion.reprocess(lake)
    batches = {
        "earlier": [
            make_posting("moved", extracted="2025-12-01", created=None),
            make_posting("removed", "QA", "2025-12-01"),
        ],
        "later": [
            make_posting("moved", extracted="2025-12-02"),
            make_posting("removed", extracted="2025-12-02"),
        ],
    }
    for load_id, rows in batches.items():
        affected_months = layers.upsert_silver(lake, postings(spark, *rows), load_id)
        assert affected_months == (
            {"2026-01", "2026-02", None} if load_id == "earlier" else set()
        )
        gold.refresh_months(lake, affected_months)
    assert_same_rows(lake.gold.read().select("year_month", "job_count"), [(None, 1)])


def test_sliding_demand(lake, odd_dir, rough_stream):
    lake = rough_stream(
        lake, "raw_job_postings", monitors.start_sliding_demand, monitors.sliding_demand
    )
    assert_matches_sql(
        monitors.sliding_demand(lake).read(), odd_dir, "{{stream_sliding_demand}}"
    )


def test_sliding_demand_keeps_one_state_row_per_posting(spark, lake, tmp_path):
    for created in ("2026-01-05", "2026-01-19"):
        postings(spark, make_posting("1", created=created)).write.mode(
            "append"
        ).parquet(str(tmp_path))
        query = monitors.start_sliding_demand(
            lake, spark.readStream.schema(BRONZE_SCHEMA).parquet(str(tmp_path))
        )
        query.awaitTermination()
        assert [
            operator.numRowsUpdated for operator in query.lastProgress.stateOperators
        ] == [1]
    assert values(monitors.sliding_demand(lake).read(), "postings") == [1] * 6


def test_fetch_health(lake, odd_dir, rough_stream):
    lake = rough_stream(
        lake, "api_pages", monitors.start_fetch_health, monitors.fetch_health
    )
    assert_matches_sql(
        monitors.fetch_health(lake).read(), odd_dir, "{{stream_fetch_health}}"
    )


def test_late_postings_merge_hiring_bursts(lake, odd_dir, rough_stream):
    lake = rough_stream(
        lake, "raw_job_postings", monitors.start_hiring_bursts, monitors.burst_parts
    )
    assert_matches_sql(
        monitors.hiring_bursts(lake), odd_dir, "{{stream_hiring_bursts}}"
    )


def test_parsed_pages_are_not_cached_and_retain_only_malformed_bodies(
    spark, lake, tmp_path
):
    # The truncated response body is synthetic test data.
    land_pages(
        pages(spark, make_page([entry("new")]), make_page('{"results": [', page_no=2)),
        str(tmp_path),
    )
    calls = []

    def record_call(_lake, parsed_df, _load_id):
        calls.append(
            (parsed_df.is_cached, dict(parsed_df.select("page_no", "body").collect()))
        )

    with patch.object(bronze, "quarantine_pages", record_call):
        layers.start_bronze(
            lake, stream_landing(spark, str(tmp_path))
        ).awaitTermination()
    assert calls == [(False, {1: None, 2: '{"results": ['})]
    assert values(lake.bronze.read(), "job_id") == ["new"]

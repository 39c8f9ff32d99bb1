"""Tests that large Silver loads are written without repartitioning by month."""

from __future__ import annotations

from unittest.mock import patch

import pytest

from hirestrata.operators import dedup
from hirestrata.plans import silver
from hirestrata.schemas import SILVER_SCHEMA
from tests.compare import assert_same_rows
from tests.rows import make_posting, postings


@pytest.mark.parametrize(
    "job", [silver.rebuild, lambda lake: silver.run_incremental(lake, "first")]
)
def test_only_duplicate_ids_are_shuffled(spark, lake, job):
    duplicates = [
        make_posting(job_id, extracted=f"2026-01-{day}")
        for job_id in ("again", None)
        for day in (11, 12)
    ]
    history_df = postings(
        spark, *duplicates, *(make_posting(str(i)) for i in range(20))
    )
    lake.bronze.append(history_df, "history")
    with (
        patch.object(silver, "ROWS_THAT_FILL_MONTHLY_FILES", 24),
        patch.object(dedup, "top_per_group", wraps=dedup.top_per_group) as shuffle_spy,
    ):
        job(lake)
    assert_same_rows(
        shuffle_spy.call_args.args[0].select("job_id"),
        [(row["job_id"],) for row in duplicates],
    )
    assert_same_rows(
        lake.silver.read().select(*SILVER_SCHEMA.names),
        silver.transform_to_silver(history_df).select(*SILVER_SCHEMA.names),
    )

"""Test the physical plan properties that the jobs rely on for large tables and skewed keys."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from hirestrata.operators.dedup import filter_new_rows
from hirestrata.operators.joins import join_null_safe
from hirestrata.plans import bronze, gold, medallion, silver
from hirestrata.plans.trials import gold_rows, derive_silver
from hirestrata.reports import serving
from hirestrata.schemas import SILVER_SCHEMA
from hirestrata.scratch import cached
from hirestrata.sources.inputs import read_input
from tests.compare import assert_same_rows
from tests.faults import corrupt_files, data_files, simulate_restart
from tests.rows import parse_timestamp, make_posting, postings

# Thresholds that make Spark treat a few thousand rows like a very large table.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def as_if_large(spark):
    original_conf = {key: spark.conf.get(key) for key in LARGE_SCALE_CONF}
    for key, value in LARGE_SCALE_CONF.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_silver_partially_deduplicates_before_its_only_shuffle(spark, odd_dir, plan_of):
    plan = plan_of(derive_silver(spark, odd_dir))
    _, before_shuffle = plan.split("Exchange")
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)
    assert "Python" not in plan


def test_gold_prunes_unused_columns_and_ranking_join(spark, odd_dir, plan_of):
    plan = plan_of(serving.domain_trend(gold_rows(spark, odd_dir)))
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert re.findall(r"(\w+)#", scanned_columns) == [
        "company_name_searched",
        "job_id",
        "job_title",
        "created",
        "extracted_at",
    ]
    assert "Join" not in plan


def test_batch_is_broadcast_only_when_small(spark, odd_dir, plan_of):
    batch_df = read_input(spark, odd_dir, "posting_batch")
    existing_df = read_input(spark, odd_dir, "raw_job_postings")
    assert "SortMergeJoin" not in plan_of(
        filter_new_rows(batch_df, existing_df, "job_id")
    )
    assert "Broadcast" not in plan_of(
        filter_new_rows(batch_df, existing_df, "job_id", limit=100)
    )


@pytest.mark.usefixtures("as_if_large")
def test_join_to_aggregates_splits_skewed_partition(spark, plan_of):
    ids_df = spark.range(0, 90_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "if(id % 3 > 0, id % 5000, NULL) AS key", "md5(string(id)) AS text"
    )
    summary_df = join_null_safe(
        skewed_df, skewed_df.groupBy("key").count(), ["key"]
    ).selectExpr("count(*)", "max(count)", "max(text)")
    assert summary_df.collect()[0][:2] == (90_000, 30_000)
    assert "skew=true" in plan_of(summary_df)


@pytest.mark.usefixtures("as_if_large")
def test_small_batch_is_cached_in_one_partition(spark):
    with cached(
        spark.range(0, 100, numPartitions=2).groupBy(F.col("id") % 50).count()
    ) as batch_df:
        assert batch_df.select(F.spark_partition_id()).distinct().count() == 1


def test_incremental_run_reads_only_new_loads(spark, lake):
    lake.bronze.append(postings(spark, make_posting("old")), "january")
    silver.run_incremental(lake, "january")
    old_files = data_files(lake.bronze) | data_files(lake.silver)
    lake.bronze.append(
        postings(
            spark, make_posting("late"), make_posting("new", extracted="2026-02-01")
        ),
        "february",
    )
    corrupt_files(old_files)
    report = silver.run_incremental(
        simulate_restart(lake, same_catalog=False), "february"
    )
    assert (report.mark, report.rows_read, report.rows_written) == (
        parse_timestamp("2026-01-10"),
        1,
        1,
    )


def test_ingest_deduplication_does_not_shuffle_descriptions(spark, odd_dir, plan_of):
    pages_df = read_input(spark, odd_dir, "api_pages")
    companies_df = read_input(spark, odd_dir, "tracked_companies")
    assert "description" not in plan_of(
        bronze.get_first_observations(
            bronze.locate_tracked_postings(pages_df, companies_df)
        )
    )


def test_monthly_refresh_and_query_prune_other_partitions(spark, lake):
    lake.bronze.append(
        postings(spark, make_posting("1"), make_posting("2", created="2026-02-01")),
        "history",
    )
    medallion.reprocess(lake)
    corrupt_files(
        file
        for file in data_files(lake.silver) | data_files(lake.gold)
        if "=2026-01" in str(file)
    )
    assert gold.refresh_months(lake, ["2026-02"]).postings == 1
    assert serving.domain_demand(lake.gold.read(), "2026-02").collect() == [
        ("data_ai", 1)
    ]


def test_large_rebuild_without_rebalance_writes_same_rows(spark, lake, odd_dir):
    lake.bronze.append(read_input(spark, odd_dir, "raw_job_postings"), "history")
    with patch.object(silver, "ROWS_THAT_FILL_MONTHLY_FILES", 1):
        silver.rebuild(lake)
    assert_same_rows(
        lake.silver.read().select(*SILVER_SCHEMA.names), derive_silver(spark, odd_dir)
    )

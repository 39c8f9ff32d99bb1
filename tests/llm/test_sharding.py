"""Test Hilbert curve invariants, shard balance and shard pruning."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from hirestrata.llm import queries
from hirestrata.llm.sharding import (
    assign_shards,
    hilbert_index,
    compute_shard_stats,
    write_shards,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import CONFLICTING_COLUMNS, table, with_conflicting_columns


def assert_contiguous_shards(rows):
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    assert [row.curve_index for row in sorted_rows] == sorted(
        row.curve_index for row in rows
    )
    slots_by_shard = defaultdict(list)
    for row in sorted_rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


@pytest.mark.parametrize("width, bits", [(1, 4), (2, 4), (3, 3), (4, 2), (5, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, width, bits):
    axes = [f"x{axis}" for axis in range(width)]
    grid_df = table(
        spark,
        product(range(1 << bits), repeat=width),
        ", ".join(f"{axis} int" for axis in axes),
    )
    curve_points = sorted(
        grid_df.select(hilbert_index(list(map(F.col, axes)), bits), *axes).collect()
    )
    assert [point[0] for point in curve_points] == list(range(1 << width * bits))
    assert all(
        sum(abs(a - b) for a, b in zip(previous[1:], current[1:])) == 1
        for previous, current in pairwise(curve_points)
    )


def test_filter_on_any_dimension_prunes_most_shards(spark, tmp_path):
    rng = random.Random(12)
    rows = [
        (row_id, f"site{rng.randrange(100):02}", rng.lognormvariate(0, 3))
        for row_id in range(6401)
    ]
    sharded_df = assign_shards(
        table(spark, rows, "id long, site string, length double"),
        ["site", "length"],
        64,
    )
    assert_contiguous_shards(sharded_df.collect())
    shard_stats = compute_shard_stats(sharded_df, ["site", "length"]).collect()
    assert len(shard_stats) == 64 and {shard.rows for shard in shard_stats} == {
        100,
        101,
    }
    assert (
        sum(shard.site.min <= "site30" <= shard.site.max for shard in shard_stats) <= 16
    )
    assert (
        sum(shard.length.min <= 2.0 <= shard.length.max for shard in shard_stats) <= 16
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(*sharded_df.columns),
        sharded_df,
    )


def test_handles_duplicate_rows_nulls_and_conflicting_columns(spark):
    rows = [("hot", date(2026, 1, 1), None, 5, 7)] * 300 + [
        (None, None, None, None, 7),
        ("", None, None, -3, 7),
    ]
    rows += [
        ("é" * 10_000 * (day == 1), date(2025, 1, day), None, day, 7)
        for day in range(1, 29)
    ]
    input_df = with_conflicting_columns(
        table(
            spark, rows, "source string, day date, nothing int, bytes long, Shard int"
        )
    )
    sharded_df = assign_shards(
        input_df, ["source", "day", "nothing", "a.b"], 7, F.col("bytes")
    )
    assert sharded_df.columns == [
        "source",
        "day",
        "nothing",
        "bytes",
        *CONFLICTING_COLUMNS,
        "curve_index",
        "shard",
        "slot",
    ]
    sharded_rows = sharded_df.collect()
    shard_sizes = Counter()
    assert Counter(row[:4] for row in sharded_rows) == Counter(row[:4] for row in rows)
    assert_contiguous_shards(sharded_rows)
    for row in sharded_rows:
        shard_sizes[row.shard] += max(row.bytes or 1, 1)
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 7) <= 28 for shard in range(7)
    )


@pytest.mark.parametrize("count", [0, 2])
def test_fewer_rows_than_shards(spark, count):
    sharded_rows = assign_shards(
        table(spark, [(1, "a")] * count), ["text"], 40
    ).collect()
    assert len({row.shard for row in sharded_rows}) == count and all(
        row.slot == 0 for row in sharded_rows
    )


def test_query_balances_shard_bytes_on_sample_data(spark, sample_dir):
    texts = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", F.encode("text", "utf-8"))
        .collect()
    )
    sharded_rows = queries.document_shards(spark, sample_dir).collect()
    shard_sizes = Counter()
    assert_same_rows(
        [row[:3] for row in sharded_rows],
        [(doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts],
    )
    assert_contiguous_shards(sharded_rows)
    for row in sharded_rows:
        shard_sizes[row.shard] += row.size
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 40)
        <= max(row.size for row in sharded_rows)
        for shard in range(40)
    )

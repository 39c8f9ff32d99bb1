"""Tests that nearest-neighbour search collects only a bounded sample to the driver, never the points table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hirestrata.operators import neighbours


@pytest.fixture
def points(spark):
    return spark.range(0, 600, numPartitions=6).selectExpr(
        "string(id) AS id", "array(cos(id), sin(id)) AS vector"
    )


def test_points_are_not_broadcast_even_when_small(points, capsys):
    neighbours.nearest_neighbours(points, count=2, tolerance=0).explain()
    broadcast_joins = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "BroadcastHashJoin" in line
    ]
    assert broadcast_joins and all(
        "BroadcastHashJoin [cell#" in join for join in broadcast_joins
    )


@pytest.mark.parametrize("wanted", [32, 1000])
def test_sample_selects_vectors_with_lowest_id_hashes(points, wanted):
    expected = points.orderBy(F.xxhash64("id")).select("vector").take(wanted)
    assert neighbours._sample_vectors(points, 600, wanted).collect() == expected

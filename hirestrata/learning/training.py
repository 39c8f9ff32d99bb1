"""Shared utilities for model training."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from hirestrata.scratch import cached

EXAMPLES_PER_TASK = 100_000
SEED = 17


@contextmanager
def in_fixed_order(
    examples: DataFrame, count: int, key: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield the `count` examples cached, and deterministically partitioned and sorted by their unique `key`.

    Seeded sampling and floating-point sums depend on partitioning and row order. Fixing both makes training
    reproducible, even on a cluster of a different size.
    """
    num_partitions = max(1, math.ceil(count / EXAMPLES_PER_TASK))
    with cached(
        examples.repartition(num_partitions, *key).sortWithinPartitions(*key)
    ) as sorted_df:
        yield sorted_df

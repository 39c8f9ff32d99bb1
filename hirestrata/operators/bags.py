"""Bag-of-words counts stored as one row per group, so shuffles and joins avoid moving one row per word.

A bag stores its distinct `words` in a single string, each preceded by a space, and their counts in `amounts` in the
same order. The first token is therefore an empty-string sentinel, whose count is the group size. If `amounts` is
absent, every count is 1.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirestrata.operators.joins import join_null_safe
from hirestrata.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORDS_PER_TILE = 1_000_000
# Hot keys are salted into parts this many times smaller than a tile, to keep tile sizes balanced.
PARTS_PER_TILE = 4


def build_word_bags(df: DataFrame, keys: Sequence[str], words: Column) -> DataFrame:
    """Build one bag per key, counting the rows that contain each word.

    Each row's `words` must be distinct and must not contain spaces.
    """
    return merge_bags(
        df.select(*keys, F.concat_ws(" ", F.lit(""), words).alias("words")), keys
    )


def merge_bags(bags: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the bags for each key, treating null as a regular key. Hot keys are pre-aggregated across many tasks."""

    def merge_sorted_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            merged = _merge_bag_batch(batch, keys)
            merged = pa.concat_batches(
                [
                    _merge_bag_batch(pa.concat_batches([*pending, merged[:1]]), keys),
                    merged[1:],
                ]
            )
            pending = [merged[-1:]]
            yield merged[:-1]
        yield from pending

    schema = _schema(bags, keys, "words string, amounts array<double>")
    partial_bags = (
        bags.hint("rebalance", *keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(merge_sorted_batches, schema)
    )
    return (
        partial_bags.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(merge_sorted_batches, schema)
    )


def aggregate_word_totals(
    bags: DataFrame, keys: Sequence[str], exclude_col: str | None = None
) -> DataFrame:
    """Sum `amount` and `rate` (count divided by group size) per key and `word`. The sentinel has a null `word`.

    `exclude_col` names a column listing the words to exclude from each bag.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bag_ids, codes, vocabulary, counts = _flatten_bags(batch)
            rates = counts / counts[codes == 0][bag_ids]
            if exclude_col:
                excluded = pc.index_in(batch[exclude_col].flatten(), vocabulary)
                excluded = pc.add(
                    pc.multiply(
                        pc.list_parent_indices(batch[exclude_col]), len(vocabulary)
                    ),
                    excluded,
                )
                keep_mask = ~pc.is_in(
                    pa.array(bag_ids * len(vocabulary) + codes), excluded
                ).to_numpy(zero_copy_only=False)
                bag_ids = bag_ids[keep_mask]
                codes = codes[keep_mask]
                counts = counts[keep_mask]
                rates = rates[keep_mask]
            group_ids, codes, sums = _sum_by_group_and_word(
                _first_index_by_key(batch, keys)[bag_ids], codes, counts, rates
            )
            columns = [
                *(batch[key].take(group_ids) for key in keys),
                vocabulary.take(codes),
                *sums,
            ]
            yield pa.record_batch(columns, [*keys, "word", "amount", "rate"])

    projected_bags = bags.select(
        *keys, "words", "amounts", *filter(None, [exclude_col])
    )
    sorted_bags = projected_bags.sortWithinPartitions(*keys) if keys else projected_bags
    partial_totals = sorted_bags.mapInArrow(
        aggregate_batches,
        _schema(bags, keys, "word string, amount double, rate double"),
    )
    word = F.nullif("word", F.lit("")).alias("word")
    return partial_totals.groupBy(*keys, word).agg(
        F.sum("amount").alias("amount"), F.sum("rate").alias("rate")
    )


def with_summed_rates(
    bags: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    words_per_tile: int = WORDS_PER_TILE,
) -> DataFrame:
    """Add `summed_rates` to materialized bags: each word's rate summed over all bags with the same key.

    Bags are cogrouped with the sums in hash buckets (tiles) of about `words_per_tile` words. Hot keys are salted
    across tiles by `salt_col`, which identifies a bag within its key. Each tile receives only the sums for its words.
    """

    def attach_summed_rates(tile: pa.Table, totals: pa.Table) -> pa.Table:
        (batch,) = tile.combine_chunks().to_batches()
        bag_ids, codes, vocabulary, _ = _flatten_bags(batch)
        combined_keys = pa.concat_tables(
            [table.select(keys) for table in (tile, totals)], promote_options="default"
        )
        key_offsets = _first_index_by_key(
            combined_keys.combine_chunks().to_batches()[0], keys
        ) * len(vocabulary)
        lookup_keys = (
            key_offsets[len(tile) :]
            + pc.index_in(totals["word"].fill_null(""), vocabulary).to_numpy()
        )
        summed_rates = (
            totals["rate"]
            .combine_chunks()
            .take(
                pc.index_in(
                    pa.array(key_offsets[bag_ids] + codes), pa.array(lookup_keys)
                )
            )
        )
        return tile.drop_columns("tile").append_column(
            "summed_rates", _split_by_bag(codes, summed_rates)
        )

    key_sizes = materialize(
        bags.groupBy(*keys).agg(F.sum(F.size("amounts")).alias("entries"))
    )
    num_tiles = (key_sizes.agg(F.sum("entries")).first()[0] or 0) // words_per_tile + 1
    parts_per_key = key_sizes.select(
        *keys, F.ceil(F.col("entries") * PARTS_PER_TILE / words_per_tile).alias("parts")
    )
    tile_id = F.pmod(
        F.xxhash64(*keys, F.pmod(F.xxhash64(salt_col), "parts")), F.lit(num_tiles)
    ).alias("tile")
    tiled_bags = join_null_safe(
        bags, F.broadcast(parts_per_key.filter("parts > 1")), keys, "left"
    ).select(*bags.columns, tile_id)
    total_rate = F.sum("rate").over(Window.partitionBy(*keys, "word")).alias("rate")
    totals = aggregate_word_totals(tiled_bags, [*keys, "tile"]).select(
        *keys, "tile", "word", total_rate
    )
    schema = _schema(bags, bags.columns, "summed_rates array<double>")
    return (
        tiled_bags.groupBy("tile")
        .cogroup(totals.groupBy("tile"))
        .applyInArrow(attach_summed_rates, schema)
    )


def _schema(bags: DataFrame, columns: Sequence[str], extra_ddl: str) -> str:
    return ", ".join(
        [
            *(
                f"{name} {bags.schema[name].dataType.simpleString()}"
                for name in columns
            ),
            extra_ddl,
        ]
    )


def _flatten_bags(
    bags: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """Return each word's bag index and dictionary code, the vocabulary, and the counts. The sentinel has code 0."""
    words = pc.split_pattern(bags["words"], " ")
    encoded = words.flatten().dictionary_encode()
    counts = (
        bags["amounts"].flatten().to_numpy()
        if "amounts" in bags.schema.names
        else np.ones(len(encoded))
    )
    return (
        pc.list_parent_indices(words).to_numpy(),
        encoded.indices.to_numpy(),
        encoded.dictionary,
        counts,
    )


def _first_index_by_key(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a group id for each row: the index of the first row with the same keys."""
    group_ids = np.zeros(len(batch), np.int64)
    for key in keys:
        codes = batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
        _, first_indices, inverse = np.unique(
            group_ids * len(batch) + codes, return_index=True, return_inverse=True
        )
        group_ids = first_indices[inverse]
    return group_ids


def _sum_by_group_and_word(
    group_ids: np.ndarray, codes: np.ndarray, *values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list]:
    """Return the sorted distinct (group id, word code) pairs and the per-pair sums of each array in `values`."""
    pairs = pa.array(group_ids << 32 | codes).dictionary_encode()
    unique_pairs = pairs.dictionary.to_numpy()
    pair_indices = pairs.indices.to_numpy()
    order = np.argsort(unique_pairs)
    return *np.divmod(unique_pairs[order], 1 << 32), [
        np.bincount(pair_indices, value)[order] for value in values
    ]


def _split_by_bag(codes: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Split `values` into one list per bag, starting a new list at each sentinel."""
    return pa.ListArray.from_arrays(
        np.append(np.flatnonzero(codes == 0), len(codes)).astype(np.int32), values
    )


def _merge_bag_batch(bags: pa.RecordBatch, keys: Sequence[str]) -> pa.RecordBatch:
    """Merge a batch into one bag per key, in order of first appearance."""
    bag_ids, codes, vocabulary, counts = _flatten_bags(bags)
    group_ids, codes, (counts,) = _sum_by_group_and_word(
        _first_index_by_key(bags, keys)[bag_ids], codes, counts
    )
    words = pc.binary_join(
        _split_by_bag(codes, vocabulary.take(codes)), pa.scalar(" ", vocabulary.type)
    )
    columns = [
        *(bags[key].take(group_ids[codes == 0]) for key in keys),
        words,
        _split_by_bag(codes, counts),
    ]
    return pa.record_batch(columns, [*keys, "words", "amounts"])

"""Exact byte-level substring deduplication: remove passages that already occur in an earlier document.

A *window* is a substring of the minimum match length. Duplicate windows are detected with Burrows-Wheeler transforms
of bounded size, so they must first be co-located:

1. A window's *anchor* (minimizer) is the smallest hash of its shorter substrings. Equal windows have equal anchors,
   so a window whose anchor occurs once in the corpus cannot be a duplicate.
2. All other windows are shuffled to the first corpus page that contains their anchor. Adjacent windows usually map
   to the same page, so they are merged into a *region* and few bytes are shuffled twice.
3. The regions of a page form a *tile*, whose transform identifies the windows that occur in an earlier document.
4. A skewed page (e.g. one with a common footer) is split into several tiles. Each emits its distinct windows and
   receives a *cross-tile match* for those that another tile found in an earlier document.

Hashes are only used for partitioning. Window equality is always checked on the actual bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirestrata.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    unflatten_bytes,
    sliding_uint64,
    flatten_bytes,
    concat_ranges,
    find_run_offsets,
    splitmix64_finalize,
    combine_chunks,
    find_true_runs,
    iter_groups,
)
from hirestrata.llm.blocks import BLOCK_BYTES, Blocks, HashedSpans, DuplicateKeys
from hirestrata.llm.burrows_wheeler import build_lcp_array, build_suffix_array
from hirestrata.llm.frames import Materializer
from hirestrata.operators.joins import BROADCAST_LIMIT_BYTES, HASH_ENTRY_BYTES
from hirestrata.scratch import materialize, staging

MIN_MATCH_BYTES = 50
TILE_BYTES = 256 << 10
_REGION_WINDOWS = 16 << 10
_CACHED_WINDOWS = 16 << 10
_NO_DOCUMENT = np.iinfo(np.int64).max


def remove_repeated_passages(
    documents: DataFrame,
    length: int = MIN_MATCH_BYTES,
    tile_bytes: int = TILE_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every substring of `length` UTF-8 bytes that also occurs in a document with a smaller id.

    Returns each row's `doc_id`, `n_bytes`, `n_removed`, the maximal `removed` byte ranges, the `kept` bytes, and
    their decoded `text`, in which partial characters become U+FFFD. Matches are computed on the original input and
    never span documents. `tile_bytes` and `block_bytes` limit per-task memory and do not affect the result.

    Null texts are treated as empty, and texts are never truncated. Rows with the same id are not deduplicated against
    each other, and rows with a null id are excluded from matching. Only `doc_id` and `text` are read. Empty input
    returns no rows.
    """
    if length < 1:
        raise ValueError("A passage has at least one byte.")
    corpus = Blocks.of(
        documents.select(F.col("doc_id").cast("long"), "text"), materialize, block_bytes
    )
    with staging(documents.sparkSession) as stage:
        regions = corpus.with_repeats(
            partial(_find_anchor_runs, length=length),
            partial(_merge_runs_into_regions, length=length),
            "page long, address long, doc_id long, start long, size long, bytes binary",
            stage,
        )
        tiled = _assign_tiles(regions, tile_bytes, stage)
        cross_tile_matches = _find_cross_tile_matches(tiled.filter("split"), length)
        all_regions = tiled.drop("split").unionByName(cross_tile_matches)
        spans = _partition_and_sort_by_tile(all_regions).mapInArrow(
            partial(_iter_duplicate_spans, length=length),
            "address long, start long, end long",
        )
        spans = materialize(spans.select("*", corpus.block_of("address")))
    schema = "doc_id long, n_bytes long, n_removed long, removed array<struct<start:long,end:long>>, kept binary"
    return corpus.beside(spans, _remove_spans, schema).withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))
    )


def _assign_tiles(
    regions: DataFrame, tile_bytes: int, stage: Materializer
) -> DataFrame:
    """Partition regions into tiles of about `tile_bytes`. Small pages share a tile; skewed pages are `split`."""
    page_sizes = stage(regions.groupBy("page").agg(F.sum("size").alias("load")))
    num_shared_tiles = (
        page_sizes.filter(f"load <= {tile_bytes}").agg(F.sum("load")).first()[0] or 0
    ) // tile_bytes + 1
    skewed_pages = stage(
        page_sizes.filter(f"load > {tile_bytes}").selectExpr(
            "page", f"ceil(load / {tile_bytes}) AS parts"
        )
    )
    if skewed_pages.count() * HASH_ENTRY_BYTES <= BROADCAST_LIMIT_BYTES:
        skewed_pages = F.broadcast(skewed_pages)
    return regions.join(skewed_pages, "page", "left").selectExpr(
        "parts IS NOT NULL AS split",
        f"""CASE WHEN parts IS NULL THEN pmod(xxhash64(page), {num_shared_tiles})
            ELSE xxhash64(page, pmod(xxhash64(address, start), parts)) END AS tile""",
        "address",
        "doc_id",
        "start",
        "bytes",
    )


def _partition_and_sort_by_tile(regions: DataFrame) -> DataFrame:
    return regions.repartition("tile").sortWithinPartitions("tile")


def _find_cross_tile_matches(split_regions: DataFrame, length: int) -> DataFrame:
    """Return a single-window region for each window that another tile found in an earlier document.

    Each tile emits a window only once, regardless of how often it occurs.
    """
    emit_distinct_windows = partial(_iter_distinct_windows, length=length)
    windows = _partition_and_sort_by_tile(split_regions).mapInArrow(
        emit_distinct_windows, "tile long, doc_id long, bytes binary"
    )
    min_doc_id = F.min("doc_id").over(Window.partitionBy("bytes"))
    duplicates = windows.withColumn("earliest", min_doc_id).filter("earliest < doc_id")
    return duplicates.selectExpr(
        "tile", "-1L AS address", "earliest AS doc_id", "0L AS start", "bytes"
    )


def _find_anchor_runs(data: np.ndarray, bounds: np.ndarray, length: int) -> HashedSpans:
    """Find runs of consecutive windows with the same anchor."""
    anchor_length = max(1, min(32, length * 2 // 3))
    ngrams = sliding_uint64(data, padding=length)
    window_ends = np.maximum(bounds[1:] - length + 1, bounds[:-1])
    is_run_start = np.zeros(len(data) + 1, bool)
    is_run_start[bounds] = is_run_start[window_ends] = True
    keys, prev_anchor = [np.empty(0, np.uint64)], None
    for start in range(0, len(data), _CACHED_WINDOWS):
        end = min(start + _CACHED_WINDOWS, len(data))
        hashes = ngrams[
            start : end + length - anchor_length + max(0, anchor_length - 8)
        ] << max(0, 64 - 8 * anchor_length)
        hashes = splitmix64_finalize(
            _expand_windows(
                hashes,
                8,
                anchor_length,
                lambda left, right: splitmix64_finalize(left) + right,
            )
        )
        anchors = _expand_windows(hashes, 1, length - anchor_length + 1, np.minimum)
        is_run_start[start] |= anchors[0] != prev_anchor
        is_run_start[start + 1 : end] |= anchors[1:] != anchors[:-1]
        keys.append(anchors.compress(is_run_start[start:end]))
        prev_anchor = anchors[-1]
    runs = np.flatnonzero(is_run_start)
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(np.searchsorted(runs, bounds)))
    valid_runs = np.flatnonzero(runs[:-1] < window_ends[rows])
    keys = splitmix64_finalize(np.concatenate(keys)[valid_runs])
    rows = rows[valid_runs]
    return HashedSpans(
        keys, rows, runs[valid_runs] - bounds[rows], runs[valid_runs + 1] - bounds[rows]
    )


def _expand_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Widen sliding-window aggregates from `width` to `target_width` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width += step
    return values


def _merge_runs_into_regions(
    documents: pa.Table, runs: HashedSpans, repeats: DuplicateKeys, length: int
) -> pa.Table:
    """Merge adjacent repeated runs that map to the same page, then split oversized regions."""
    data, bounds = flatten_bytes(documents["text"])
    rows = runs.rows[repeats.pieces]
    starts = runs.starts[repeats.pieces]
    ends = runs.ends[repeats.pieces]
    region_offsets = find_run_offsets(
        run_start_mask(rows)
        | run_start_mask(repeats.pages)
        | (starts != np.roll(ends, 1))
    )
    first_runs = region_offsets[:-1]
    ends = ends[region_offsets[1:] - 1]
    chunk_counts = (ends - starts[first_runs] - 1) // _REGION_WINDOWS + 1
    first_runs = np.repeat(first_runs, chunk_counts)
    ends = np.repeat(ends, chunk_counts)
    rows = rows[first_runs]
    starts = starts[first_runs] + concat_ranges(0, chunk_counts) * _REGION_WINDOWS
    sizes = np.minimum(ends - starts, _REGION_WINDOWS) + length - 1
    regions = {
        "page": repeats.pages[first_runs],
        "address": documents["address"].take(rows),
        "doc_id": documents["doc_id"].take(rows),
        "start": starts,
        "size": sizes,
        "bytes": unflatten_bytes(
            data[concat_ranges(bounds[rows] + starts, sizes)], lengths_to_offsets(sizes)
        ),
    }
    return pa.table(regions).drop_null()


class _WindowMatches(NamedTuple):
    """A tile's distinct regions concatenated into `text`, and its groups of identical windows."""

    text: np.ndarray
    region_starts: np.ndarray
    region_windows: np.ndarray
    suffixes: np.ndarray
    class_bounds: np.ndarray
    earliest: np.ndarray


def _match_windows(tile: pa.Table, length: int) -> _WindowMatches:
    """Group identical windows and find each group's smallest `doc_id`. Windows that overrun a region get `_NO_DOCUMENT`."""
    encoded = combine_chunks(tile["bytes"]).dictionary_encode()
    codes = encoded.indices.to_numpy()
    text, bounds = flatten_bytes(encoded.dictionary)
    window_counts = np.diff(bounds) - length + 1
    region_doc_ids = np.full((len(window_counts), 2), _NO_DOCUMENT)
    np.minimum.at(region_doc_ids[:, 0], codes, tile["doc_id"].to_numpy())
    doc_id_by_position = np.repeat(
        region_doc_ids.ravel(),
        np.column_stack(
            [window_counts, np.full_like(window_counts, length - 1)]
        ).ravel(),
    )
    suffixes = build_suffix_array(text, length)
    class_bounds = find_run_offsets(
        build_lcp_array(text[suffixes - 1], length) < length
    )
    min_doc_ids = np.minimum.reduceat(doc_id_by_position[suffixes], class_bounds[:-1])
    return _WindowMatches(
        text, bounds[codes], window_counts[codes], suffixes, class_bounds, min_doc_ids
    )


def _iter_distinct_windows(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for tile in iter_groups(batches, "tile"):
        matches = _match_windows(tile, length)
        has_document = matches.earliest != _NO_DOCUMENT
        positions = matches.suffixes[matches.class_bounds[:-1][has_document]]
        sizes = np.full(len(positions), length)
        yield pa.record_batch(
            {
                "tile": np.full(len(positions), tile["tile"][0].as_py()),
                "doc_id": matches.earliest[has_document],
                "bytes": unflatten_bytes(
                    matches.text.take(concat_ranges(positions, sizes), mode="wrap"),
                    lengths_to_offsets(sizes),
                ),
            }
        )


def _iter_duplicate_spans(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the byte ranges of windows that also occur in an earlier document."""
    for tile in iter_groups(batches, "tile"):
        matches = _match_windows(tile, length)
        min_doc_id_by_position = np.empty(len(matches.text), np.int64)
        min_doc_id_by_position[matches.suffixes] = np.repeat(
            matches.earliest, np.diff(matches.class_bounds)
        )
        window_starts = concat_ranges(matches.region_starts, matches.region_windows)
        bounds = lengths_to_offsets(matches.region_windows)
        is_duplicate = min_doc_id_by_position[window_starts] < np.repeat(
            tile["doc_id"].to_numpy(), matches.region_windows
        )
        starts, ends = find_true_runs(is_duplicate, bounds)
        regions = np.searchsorted(bounds, starts, "right") - 1
        shift = tile["start"].to_numpy()[regions] - bounds[regions]
        addresses = tile["address"].to_numpy()[regions]
        yield pa.record_batch(
            {
                "address": addresses,
                "start": starts + shift,
                "end": ends + shift + length - 1,
            }
        )


def _remove_spans(documents: pa.Table, spans: pa.Table) -> pa.Table:
    """Remove possibly overlapping spans from the documents of one block."""
    documents = documents.sort_by("address")
    data, bounds = flatten_bytes(documents["text"])
    doc_offsets = bounds[
        np.searchsorted(documents["address"].to_numpy(), spans["address"].to_numpy())
    ]
    endpoints = np.concatenate(
        [spans["start"].to_numpy() + doc_offsets, spans["end"].to_numpy() + doc_offsets]
    )
    order = np.argsort(endpoints)
    open_spans = lengths_to_offsets(np.where(order < len(spans), 1, -1))
    is_removed = np.repeat(
        open_spans > 0, np.diff(endpoints[order], prepend=0, append=len(data))
    )
    starts, ends = find_true_runs(is_removed, bounds)
    first_runs = np.searchsorted(starts, bounds)
    cumulative_removed = lengths_to_offsets(ends - starts)[first_runs]
    doc_offsets = np.repeat(bounds[:-1], np.diff(first_runs))
    removed = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "n_bytes": np.diff(bounds),
            "n_removed": np.diff(cumulative_removed),
            "removed": pa.ListArray.from_arrays(first_runs.astype(np.int32), removed),
            "kept": unflatten_bytes(data[~is_removed], bounds - cumulative_removed),
        }
    )

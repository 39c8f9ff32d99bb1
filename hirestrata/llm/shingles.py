"""Compute each text's set of word shingles as 64-bit hashes."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from hirestrata.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    sliding_uint64,
    concat_ranges,
    splitmix64_finalize,
    find_word_spans,
)
from hirestrata.llm.blocks import HashedSpans

# The odd integer closest to 2^64 divided by the golden ratio.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, words: int) -> HashedSpans:
    """Return the distinct word n-gram hashes (n = `words`) of each flattened text, sorted by text and hash.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than n words produces a
    single shingle containing all of them, and a text with no words produces none.
    """
    starts, ends = find_word_spans(data, bounds)
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    word_counts = np.diff(np.searchsorted(starts, bounds))
    padded_offsets = lengths_to_offsets(word_counts + words - 1)
    padded_hashes = np.zeros(padded_offsets[-1] + words - 1, np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = _hash_words(
        data | is_upper.view(np.uint8) << 5, starts, ends - starts
    )
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for i in range(words):
        hashes *= _GOLDEN_GAMMA
        hashes += padded_hashes[i : i + len(hashes)]
    shingle_counts = np.maximum(word_counts - words + 1, word_counts > 0)
    hashes = splitmix64_finalize(
        hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
    )
    for start, end in pairwise(lengths_to_offsets(shingle_counts).tolist()):
        hashes[start:end].sort()
    row_indices = np.repeat(
        np.arange(len(shingle_counts), dtype=np.int32), shingle_counts
    )
    distinct_mask = run_start_mask(hashes) | run_start_mask(row_indices)
    return HashedSpans(hashes[distinct_mask], row_indices[distinct_mask])


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash variable-length words by summing their 8-byte chunk hashes, each salted with the remaining byte count."""
    byte_windows = sliding_uint64(data)

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = byte_windows[positions] << (
            np.maximum(8 - remaining_bytes, 0) * 8
        ).view(np.uint64)
        return splitmix64_finalize(
            chunks + remaining_bytes.view(np.uint64) * _GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, lengths)
    long_word_indices = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_word_indices] - 1) // 8
    word_indices = np.repeat(long_word_indices, extra_chunk_counts)
    offsets = concat_ranges(1, extra_chunk_counts) * 8
    np.add.at(
        hashes,
        word_indices,
        hash_chunks(starts[word_indices] + offsets, lengths[word_indices] - offsets),
    )
    return hashes

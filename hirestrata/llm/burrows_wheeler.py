"""Group equal substrings by breadth-first backward extension over a Burrows-Wheeler transform (BWT).

Implements the method of Beller, Gog, Ohlebusch and Schnattinger (J. Discrete Algorithms, 2013), truncated at a
length threshold and vectorized over each search level. The text is treated as circular, so no sentinel is needed.
"""

from __future__ import annotations

import numpy as np

from hirestrata.llm.arrays import run_start_mask


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of a circular text, sorted by at least the first `depth` bytes of each suffix.

    Each pass packs as many ranks from the previous pass as fit in 64 bits, so a depth of 50 takes three sorts.
    """
    ranks = text.astype(np.uint64)
    rank_bits = 8
    prefix_length = 1
    while True:
        keys = ranks.copy()
        for slot in range(1, 64 // rank_bits):
            keys <<= rank_bits
            keys |= np.roll(ranks, -slot * prefix_length)
        order = np.argsort(keys)
        prefix_length *= 64 // rank_bits
        if prefix_length >= depth:
            return order
        ranks[order] = np.cumsum(run_start_mask(keys[order]), dtype=np.uint64)
        rank_bits = len(text).bit_length()


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor, capped at `max_lcp`.

    Level n holds intervals of suffixes that share an n-byte prefix. If such an interval is the first to end at a
    position, the LCP there is n - 1. Only those intervals are extended, so their count is bounded by the number of
    suffixes. Positions where no interval has ended by level `max_lcp` are inside a long match.
    """
    bit_planes = _build_wavelet_matrix(bwt)
    lcp = np.full(len(bwt) + 1, max_lcp, np.int32)
    lcp[0] = lcp[-1] = 0
    starts = np.zeros(1, np.int32)
    ends = np.full(1, len(bwt), np.int32)
    for length in range(max_lcp):
        starts, ends = _extend_backwards(bit_planes, starts, ends)
        unvisited = np.flatnonzero(lcp.take(ends) == max_lcp)
        if not len(unvisited):
            break
        starts = starts.take(unvisited)
        ends = ends.take(unvisited)
        lcp[ends] = length
    return lcp[:-1]


def _build_wavelet_matrix(symbols: np.ndarray) -> list[np.ndarray]:
    """Return cumulative zero counts per bit plane, lowest bit first, with symbols sorted by the preceding planes."""
    bit_planes = []
    for bit in range(8):
        is_zero = symbols & (1 << bit) == 0
        zeros_before = np.zeros(len(symbols) + 1, np.int32)
        np.cumsum(is_zero, out=zeros_before[1:])
        bit_planes.append(zeros_before)
        symbols = np.concatenate(
            [symbols.compress(is_zero), symbols.compress(~is_zero)]
        )
    return bit_planes


def _extend_backwards(
    bit_planes: list[np.ndarray], starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix intervals of all one-byte left extensions of the given intervals.

    Traversing the bit planes radix-sorts the BWT, which is equivalent to its last-to-first (LF) mapping.
    """
    for zeros_before in bit_planes:
        low = zeros_before.take(starts)
        high = zeros_before.take(ends)
        num_zeros = zeros_before[-1]
        starts = np.concatenate([low, starts - low + num_zeros])
        ends = np.concatenate([high, ends - high + num_zeros])
        non_empty = np.flatnonzero(starts < ends)
        starts = starts.take(non_empty)
        ends = ends.take(non_empty)
    return starts, ends

"""The gap-weighted subsequence kernel (Lodhi et al., JMLR 2002) between words and a set of landmark words.

A word's features are its three-symbol subsequences with at most `MAX_GAP` symbols skipped in each gap, weighted by
`DECAY` raised to the total number of skipped symbols. Word boundaries count as symbols. Most features are therefore
preserved when a letter is inserted, deleted or substituted. The kernel is the cosine similarity of two feature
vectors raised to `KERNEL_DEGREE`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hirestrata.llm.arrays import lengths_to_offsets, flatten_bytes, concat_ranges

DECAY = 0.7
MAX_GAP = 2
KERNEL_DEGREE = 3
WINDOW_SIZE = 20
_BOUNDARY_SYMBOL = ord(" ")
_WORD_BATCH_SIZE = 512
_NUM_BUNDLES = 8
_ROUNDING_TOLERANCE = 1e-3


class LandmarkKernel:
    """Compares words with `landmarks` of at most `WINDOW_SIZE` letters, using overlapping windows for longer words."""

    def __init__(self, landmarks: Sequence[str]):
        self.landmarks = list(landmarks)
        alphabet = np.array(sorted({_BOUNDARY_SYMBOL, *map(ord, "".join(landmarks))}))
        self._base = len(alphabet) + 1
        self._letter_codes = np.zeros(alphabet[-1] + 2, np.int64)
        self._letter_codes[alphabet] = np.arange(1, self._base)

        keys = [np.empty(0, np.int64)]
        weights = [np.empty(0)]
        for landmark_indices, symbols in _iter_window_batches(
            pa.array(self.landmarks, pa.string())
        ):
            (first, second, third), gap_weights = _enumerate_subsequences(len(symbols))
            codes = self._letter_codes[symbols]
            triples = (codes[first] * self._base + codes[second]) * self._base + codes[
                third
            ]
            keys.append((triples * len(landmarks) + landmark_indices).ravel())
            weights.append(
                np.outer(gap_weights, 1 / _compute_feature_norms(symbols)).ravel()
            )
        keys, key_indices = np.unique(np.concatenate(keys), return_inverse=True)
        triples, self._holders = np.divmod(keys, max(len(landmarks), 1))
        self._weights = np.bincount(key_indices, np.concatenate(weights)).astype(
            np.float32
        )

        # Two-level inverted index: the first two symbols select a row, and the third a posting list of landmarks.
        pairs, pair_indices = np.unique(triples // self._base, return_inverse=True)
        self._pair_rows = np.zeros(self._base**2, np.int64)
        self._pair_rows[pairs] = np.arange(1, len(pairs) + 1) * self._base
        slots = (pair_indices + 1) * self._base + triples % self._base
        self._holder_counts = np.bincount(
            slots, minlength=(len(pairs) + 1) * self._base
        )
        self._holder_starts, self._held = (
            lengths_to_offsets(self._holder_counts),
            self._holder_counts > 0,
        )

    def similarities(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of each window's word index and its kernel values against all landmarks."""
        num_landmarks = len(self.landmarks)
        for word_indices, symbols, slots, gap_weights in self._looked_up(words):
            num_windows = len(word_indices)
            hits = np.flatnonzero(self._held.take(slots))
            slots = slots.take(hits)
            subseq_indices = hits // num_windows
            posting_counts = self._holder_counts.take(slots)
            postings = concat_ranges(self._holder_starts.take(slots), posting_counts)
            flat_indices = np.repeat(
                (hits - subseq_indices * num_windows) * num_landmarks, posting_counts
            ) + self._holders.take(postings)
            products = np.repeat(
                gap_weights.take(subseq_indices), posting_counts
            ) * self._weights.take(postings)
            cosines = (
                np.bincount(flat_indices, products, num_windows * num_landmarks)
                .astype(np.float32)
                .reshape(num_windows, num_landmarks)
            )
            cosines /= _compute_feature_norms(symbols)[:, None]
            kernel = cosines.copy()
            for _ in range(KERNEL_DEGREE - 1):
                kernel *= cosines
            yield word_indices, kernel

    def project(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Multiply each word's kernel values by a vector or matrix of `weights`.

        A long word is represented by the window with the highest similarity to any landmark.
        """
        projected = np.zeros((len(words), *weights.shape[1:]), np.float32)
        word_max_sim = np.zeros(len(words), np.float32)
        for word_indices, kernel in self.similarities(words):
            window_max_sim = kernel.max(axis=1, initial=0)
            np.maximum.at(word_max_sim, word_indices, window_max_sim)
            is_best_window = window_max_sim == word_max_sim[word_indices]
            projected[word_indices[is_best_window]] = (
                kernel @ weights.astype(np.float32)
            )[is_best_window]
        return projected

    def ceilings(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Return a per-word upper bound on `project` for a vector of `weights`, at a much lower cost.

        Landmarks with similar prefixes are bundled. By Minkowski's inequality, each subsequence adds at most a fixed
        amount to the root of a bundle's contribution. The feature norm is smallest when no subsequence repeats.
        """
        positive_indices = sorted(
            np.flatnonzero(weights > 0), key=self.landmarks.__getitem__
        )
        bundle_ids = np.zeros(len(weights), np.int64)
        bundle_ids[positive_indices] = (
            np.arange(len(positive_indices))
            * _NUM_BUNDLES
            // max(len(positive_indices), 1)
        )
        slot_to_row = np.cumsum(self._held) * self._held
        feature_bounds = np.zeros((slot_to_row.max() + 1, _NUM_BUNDLES), np.float32)
        powers = np.maximum(weights, 0)[self._holders] * self._weights**KERNEL_DEGREE
        np.add.at(
            feature_bounds,
            (np.repeat(slot_to_row, self._holder_counts), bundle_ids[self._holders]),
            powers,
        )
        feature_bounds **= 1 / KERNEL_DEGREE
        upper_bounds = np.zeros(len(words), np.float32)
        for word_indices, _, slots, gap_weights in self._looked_up(words):
            contributions = feature_bounds.take(
                slot_to_row.take(slots), axis=0
            ).reshape(len(slots), -1)
            roots = (gap_weights / np.linalg.norm(gap_weights) @ contributions).reshape(
                -1, _NUM_BUNDLES
            )
            np.maximum.at(
                upper_bounds, word_indices, (roots**KERNEL_DEGREE).sum(axis=1)
            )
        return upper_bounds + _ROUNDING_TOLERANCE

    def _looked_up(self, words: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the batches from `_iter_window_batches` with each subsequence's inverted index slot and gap weight."""
        subsequence_cache = {}
        for word_indices, symbols in _iter_window_batches(words):
            length = len(symbols)
            if length not in subsequence_cache:
                subsequence_cache[length] = _enumerate_subsequences(length)
            (first, second, third), gap_weights = subsequence_cache[length]
            codes = self._letter_codes.take(symbols, mode="clip")
            slots = self._pair_rows[codes[:, None] * self._base + codes][first, second]
            slots += codes[third]
            yield word_indices, symbols, slots, gap_weights


def _iter_window_batches(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of equal-length windows as word indices and one symbol column per window. Skip empty words."""
    code_points = np.frombuffer(
        flatten_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<i4"
    )
    word_lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    stride = WINDOW_SIZE // 2
    window_counts = np.where(
        word_lengths > WINDOW_SIZE, (word_lengths - 1) // stride, word_lengths > 0
    )
    word_indices = np.repeat(np.arange(len(words)), window_counts)
    offsets = concat_ranges(0, window_counts) * stride
    starts = lengths_to_offsets(word_lengths)[word_indices] + offsets
    lengths = np.minimum(word_lengths[word_indices] - offsets, WINDOW_SIZE)
    for length in np.flatnonzero(np.bincount(lengths)):
        window_indices = np.flatnonzero(lengths == length)
        for batch in np.split(
            window_indices,
            range(_WORD_BATCH_SIZE, len(window_indices), _WORD_BATCH_SIZE),
        ):
            symbols = np.full((length + 2, len(batch)), _BOUNDARY_SYMBOL, np.int32)
            symbols[1:-1] = code_points[starts[batch] + np.arange(length)[:, None]]
            yield word_indices[batch], symbols


def _enumerate_subsequences(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the three positions and the gap weight of each subsequence of a string of the given length."""
    positions = np.array(list(combinations(range(length), 3))).T
    positions = positions[:, np.diff(positions, axis=0).max(axis=0) <= MAX_GAP + 1]
    return positions, (DECAY ** (positions[2] - positions[0] - 2)).astype(np.float32)


def _compute_feature_norms(symbols: np.ndarray) -> np.ndarray:
    """Compute the L2 norm of each column's feature vector by dynamic programming over its self-matches."""
    length = len(symbols)
    gaps = np.subtract.outer(np.arange(length), np.arange(length)) - 1
    decay = np.where((gaps >= 0) & (gaps <= MAX_GAP), DECAY ** np.abs(gaps), 0).astype(
        np.float32
    )
    matches = equal_mask = (symbols[:, None] == symbols).astype(np.float32)
    for _ in range(2):
        matches = equal_mask * (
            decay @ (decay @ matches.reshape(length, -1)).reshape(equal_mask.shape)
        )
    return np.sqrt(matches.sum(axis=(0, 1)))

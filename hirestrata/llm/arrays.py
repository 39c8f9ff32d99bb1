"""Vectorized text operations on flat NumPy arrays, so that a task handles millions of words without a Python loop."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2 << 20
MAX_CACHE_BYTES = 32 << 20


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and the offsets of each text. Nulls are treated as empty."""
    texts = combine_chunks(texts.cast(pa.large_binary())).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `data` at the element `offsets` into an Arrow binary array. This is the inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def combine_chunks(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return `values` as a single contiguous array."""
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def find_run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a run-start mask to start offsets, followed by the end offset of the last run."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of the runs of true values in `mask`, splitting runs at `offsets`."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of the words in flattened texts, splitting on ASCII whitespace."""
    return find_true_runs(
        (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r"))), offsets
    )


def sliding_uint64(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte of `data` and at each of `padding` trailing zero bytes."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, "<u8", padded, strides=(1,))


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers (Steele et al., OOPSLA 2014)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most `BATCH_BYTES` of `column`, excluding its last value."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(
            find_run_offsets(run_start_mask(byte_offsets // BATCH_BYTES))
        ):
            yield batch[start:end]
        pa.default_memory_pool().release_unused()


def iter_groups(batches: Iterable[pa.RecordBatch], key_col: str) -> Iterator[pa.Table]:
    """Yield one table per run of consecutive rows with the same non-null numeric key, across batch boundaries."""
    pending: list[pa.RecordBatch] = []
    current_key = None
    for batch in batches:
        keys = batch[key_col].to_numpy()
        for start, end in pairwise(find_run_offsets(run_start_mask(keys))):
            if pending and keys[start] != current_key:
                yield pa.Table.from_batches(pending)
                pending = []
            current_key = keys[start]
            pending.append(batch[start:end])
    if pending:
        yield pa.Table.from_batches(pending)


class WordCache:
    """Memoize an expensive function per distinct word, caching results until `MAX_CACHE_BYTES` is reached.

    Frequent words appear early in any corpus, so there is no benefit to evicting entries.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._words = pa.array([], pa.binary())
        self._values = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        dictionary_indices = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(dictionary_indices >= 0)
        value_indices = np.full(len(encoded.dictionary), -1)
        value_indices[dictionary_indices[cache_hits]] = np.arange(len(cache_hits))
        cache_misses = np.flatnonzero(value_indices < 0)
        value_indices[cache_misses] = len(cache_hits) + np.arange(len(cache_misses))
        new_words = encoded.dictionary.take(cache_misses)
        new_values = self._compute(new_words)
        values = pa.concat_arrays([self._values.take(cache_hits), new_values]).take(
            value_indices
        )
        if self._words.nbytes + self._values.nbytes < MAX_CACHE_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._values = pa.concat_arrays([self._values, new_values])
        return values.take(encoded.indices)

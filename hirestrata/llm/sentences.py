"""Sentence and word tokenization, and normalization of common word obfuscations."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hirestrata.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    unflatten_bytes,
    sliding_uint64,
    flatten_bytes,
    concat_ranges,
    find_run_offsets,
    find_true_runs,
)


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_WORD_BYTE_MASK = ~_build_byte_mask(b" \t\n\v\f\r,;:/|")
_SENTENCE_END_MASK = _build_byte_mask(b".!?\n")
_PUNCTUATION_MASK = _build_byte_mask(b".!?\"')")
# Byte length of a UTF-8 character, indexed by its leading byte.
_UTF8_CHAR_LENGTHS = (
    np.searchsorted([0xC0, 0xE0, 0xF0], np.arange(256), "right") + 1
).astype(np.int8)
# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"013457@$", b"oieastas"), np.uint8)
_PREFIX_BYTES = 3
_MERGE_BATCH_SIZE = 1 << 19


class Sentences(NamedTuple):
    """Tokenized texts: the raw `words`, sentence offsets into the words, and text offsets into the sentences.

    `pieces` holds the word fragments before single letters are merged, and `piece_bounds` the word offsets into them.
    """

    words: pa.Array
    word_bounds: np.ndarray
    text_bounds: np.ndarray
    pieces: pa.Array
    piece_bounds: np.ndarray


def split_sentences(texts: pa.Array) -> Sentences:
    """Split full texts into sentences and words, merging consecutive single letters ("s p a c e d") into one word."""
    data, offsets = flatten_bytes(texts)
    starts, ends = find_true_runs(_WORD_BYTE_MASK[data], offsets)
    is_text_start = np.zeros(len(starts) + 1, bool)
    is_text_start[np.searchsorted(starts, offsets)] = True
    last_bytes = data[ends - 1]
    is_single_char = (
        ends - starts - _PUNCTUATION_MASK[last_bytes]
        == _UTF8_CHAR_LENGTHS[data[starts]]
    )
    is_sentence_end = (
        _SENTENCE_END_MASK[last_bytes]
        | _SENTENCE_END_MASK[data.take(ends, mode="clip")]
    )
    is_word_start = is_text_start[:-1] | ~(is_single_char & np.roll(is_single_char, 1))
    fragments = unflatten_bytes(data, np.append(starts, len(data)))
    starts = starts[is_word_start]
    sentence_offsets = find_run_offsets(
        (is_text_start[:-1] | np.roll(is_sentence_end, 1))[is_word_start]
    )
    words = unflatten_bytes(data, np.append(starts, len(data)))
    return Sentences(
        words,
        sentence_offsets,
        np.searchsorted(starts[sentence_offsets[:-1]], offsets),
        fragments,
        find_run_offsets(is_word_start),
    )


def iter_merged_fragments(
    sentences: Sentences, target_words: Sequence[str]
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield batches of merged adjacent fragments, with the indices of the first and last word each merge spans.

    Every adjacent pair within a sentence is merged. Longer runs are merged only if they share a prefix with one of
    the `target_words` and are at most one byte longer than it.
    """
    encoded = sentences.pieces.dictionary_encode()
    data, offsets = flatten_bytes(
        deobfuscate_words(encoded.dictionary).take(encoded.indices)
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    offsets = np.append(offsets[non_empty], len(data))
    word_indices = _offsets_to_parent_indices(sentences.piece_bounds)[non_empty]
    sentence_indices = np.append(
        _offsets_to_parent_indices(sentences.word_bounds)[word_indices], -1
    )
    byte_windows = sliding_uint64(data)
    prefixes, prefix_max_lengths = _build_prefix_length_index(target_words)
    for batch_start in range(0, len(non_empty), _MERGE_BATCH_SIZE):
        starts = np.arange(
            batch_start, min(batch_start + _MERGE_BATCH_SIZE, len(non_empty))
        )
        prefix_indices = pc.index_in(
            pa.array(byte_windows[offsets[starts]] & (256**_PREFIX_BYTES - 1)), prefixes
        )
        max_lengths = prefix_max_lengths.take(prefix_indices).fill_null(0).to_numpy()
        for span in count(2):
            starts = starts[
                sentence_indices[starts + span - 1] == sentence_indices[starts]
            ]
            if span > 2:
                starts = starts[
                    offsets[starts + span] - offsets[starts]
                    <= max_lengths[starts - batch_start]
                ]
            if not len(starts):
                break
            lengths = offsets[starts + span] - offsets[starts]
            merged = unflatten_bytes(
                data[concat_ranges(offsets[starts], lengths)],
                lengths_to_offsets(lengths),
            )
            yield merged, word_indices[starts], word_indices[starts + span - 1]


def _offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def _build_prefix_length_index(
    target_words: Sequence[str],
) -> tuple[pa.Array, pa.Array]:
    """Return the word prefixes packed as integers and, per prefix, the byte length of its longest word plus one."""
    encoded_words = sorted((word.encode() for word in target_words), key=len)
    max_lengths = {
        int.from_bytes(word[:_PREFIX_BYTES], "little"): len(word) + 1
        for word in encoded_words
    }
    return pa.array(list(max_lengths), pa.uint64()), pa.array(
        list(max_lengths.values()), pa.int64()
    )


def deobfuscate_words(words: pa.Array) -> pa.Array:
    """Normalize words: decode leetspeak, lowercase, strip non-letters and cap runs of an ASCII letter at two."""
    data, offsets = flatten_bytes(words)
    lowercased = pc.utf8_lower(
        unflatten_bytes(_LEETSPEAK_TABLE[data], offsets).cast(pa.string())
    )
    data, offsets = flatten_bytes(
        pc.replace_substring_regex(
            pc.ascii_trim(lowercased, " \n.,"), r"[^\pL\pM]+", ""
        )
    )
    is_run_start = np.append(run_start_mask(data), True)
    is_run_start[offsets] = True
    drop_indices = np.flatnonzero(
        ~(is_run_start | np.roll(is_run_start, 1))[:-1] & (data < 0x80)
    )
    return unflatten_bytes(
        np.delete(data, drop_indices), offsets - np.searchsorted(drop_indices, offsets)
    ).cast(pa.string())

"""Encode full texts as token IDs using a vocabulary file from the `tokenizers` library."""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from hirestrata.llm.arrays import (
    WordCache,
    lengths_to_offsets,
    run_start_mask,
    unflatten_bytes,
    flatten_bytes,
    find_run_offsets,
)

# Limit the batch size: `tokenizers` needs on the order of a hundred bytes of memory per input byte.
_BYTES_PER_CALL = 256 << 10
_BYTES_PER_STRING = 4 << 10


class Encoder:
    """Produces exactly the same IDs as the tokenizer, without added special tokens, truncation or padding.

    Byte-level BPE never merges across word boundaries, so with such a vocabulary each distinct word is encoded once
    and cached. This is many times faster and avoids encoding a very long text in a single call.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo: WordCache | None = None
        config = json.loads(self._tokenizer.to_str())
        self._by_word = _is_plain_byte_level_bpe(config)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        # A word starts at a space that is not followed by whitespace or an added token. In UTF-8, non-ASCII
        # whitespace begins with one of these four bytes.
        self._starts_word = (np.arange(256) > ord(" ")) & ~np.isin(
            np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
        )
        for token in config["added_tokens"]:
            self._token_bytes[token["id"]] = len(token["content"].encode())
            self._starts_word[token["content"].encode()[0]] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and each text's offsets into them. Nulls are treated as empty strings."""
        # Each task has a single core, and every extra thread would retain its own memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        data, offsets = flatten_bytes(texts)
        if not self._by_word:
            return self._encode_strings(data, offsets)
        self._memo = self._memo or WordCache(self._encode_words)
        is_word_start = np.zeros(len(data) + 1, bool)
        space_indices = np.flatnonzero(data[:-1] == ord(" "))
        is_word_start[space_indices] = self._starts_word[data[space_indices + 1]]
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        ids = self._memo(unflatten_bytes(data, word_offsets))
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, offsets)
        ].astype(np.int64)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words as concatenated strings, then recover the word boundaries from the token byte lengths."""
        data, offsets = flatten_bytes(words)
        starts = offsets[:-1]
        second_bytes = data.take(starts + 1, mode="clip")
        can_concat = (
            (data[starts] == ord(" "))
            & self._starts_word[second_bytes]
            & (np.diff(offsets) > 1)
        )
        ids, _ = self._encode_strings(
            data,
            offsets[
                find_run_offsets(
                    ~can_concat | run_start_mask(starts // _BYTES_PER_STRING)
                )
            ],
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)

    def _encode_strings(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        strings = unflatten_bytes(data, offsets).cast(pa.string())
        batch_offsets = find_run_offsets(
            run_start_mask(offsets[:-1] // _BYTES_PER_CALL)
        )
        id_batches = [np.empty(0, np.uint32)]
        token_counts = []
        for start, end in zip(batch_offsets, batch_offsets[1:]):
            encodings = self._tokenizer.encode_batch_fast(
                strings[start:end].to_pylist(), add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            token_counts += map(len, id_lists)
            id_batches.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
        return np.concatenate(id_batches), lengths_to_offsets(token_counts)


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE, whose tokens contain a space only at the start."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    crosses_word_boundary = (
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or " " in token["content"]
        for token in config["added_tokens"]
    )
    return (
        config["normalizer"] is None
        and tuple(map(pre_tokenizer.get, ("type", "use_regex", "add_prefix_space")))
        == ("ByteLevel", True, False)
        and model["type"] == "BPE"
        and not any(
            model[name]
            for name in (
                "dropout",
                "unk_token",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            )
        )
        and not any(crosses_word_boundary)
    )

"""Test passage deduplication against a brute-force index of all sliding byte windows."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest

from hirestrata.llm import queries
from hirestrata.llm.burrows_wheeler import build_lcp_array, build_suffix_array
from hirestrata.llm.repeated_passages import remove_repeated_passages
from tests.compare import assert_same_rows
from tests.llm.corpora import generate_text, table, with_conflicting_columns


def brute_force_dedup(rows, length):
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, text in sorted(row for row in encoded_rows if row[0] is not None):
        for start in range(len(text) - length + 1):
            min_id_by_window.setdefault(text[start : start + length], doc_id)
    for doc_id, text in encoded_rows:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1 if doc_id is not None else 0):
            if min_id_by_window[text[start : start + length]] < doc_id:
                removal_mask[start : start + length] = b"\1" * length
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, len(text), sum(removal_mask), [
            run.span() for run in re.finditer(b"\1+", removal_mask)
        ], retained_bytes


def run_passage_dedup(documents, *args, **kwargs):
    result = remove_repeated_passages(documents, *args, **kwargs).collect()
    return [
        (*row[:3], list(map(tuple, row.removed)), bytes(row.kept)) for row in result
    ]


@pytest.mark.parametrize(
    "text",
    [b"a", b"aaaaaa", b"abababab", b"mississippi", bytes(range(256)) * 2 + b"\xff\0\0"],
)
@pytest.mark.parametrize("limit", [1, 3, 50])
def test_lcp_array_is_exact_up_to_limit(text, limit):
    symbols = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(symbols, limit)
    prefixes = [
        (text * (limit + 1))[offset : offset + limit] for offset in suffix_array
    ]
    assert prefixes == sorted(prefixes)
    expected = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]
    assert build_lcp_array(symbols[suffix_array - 1], limit).tolist() == expected


@pytest.mark.parametrize("sizes", [{}, {"tile_bytes": 3000, "block_bytes": 5000}])
def test_handles_edge_cases_and_high_frequency_passage(spark, sizes):
    rng = random.Random(1)
    footer = generate_text(rng, 20)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 9000)
    rows = [
        (100 + i, f"{generate_text(rng, 12)} {footer} {generate_text(rng, i % 5)}")
        for i in range(300)
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, "short"),
        (4, "short"),
        (9, passage),
        (-5, passage[20:200]),
        (None, passage),
    ]
    rows += [(10, "x" * 49), (11, "x" * 50), (12, "x" * 49), (13, "x" * 20_000)]
    rows += [(14, "é" * 40), (15, "è" + "é" * 30 + "ê")]
    rows += [
        (20, long_text),
        (21, long_text[:30_000] + "?" + long_text[30_000:]),
        (30, "y" * 80),
        (30, "y" * 80),
        (31, "\0" * 70),
    ]
    rows += [
        (40, "p" * 30),
        (41, "q" * 30),
        (42, "p" * 30 + "q" * 30),
        (2**63 - 1, footer),
    ]
    assert_same_rows(
        run_passage_dedup(with_conflicting_columns(table(spark, rows)), **sizes),
        brute_force_dedup(rows, 50),
    )


@pytest.mark.parametrize("length", [1, 9, 14])
def test_handles_overlapping_matches_with_binary_alphabet(spark, length):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(120))))
        for doc_id in range(80)
    ]
    assert_same_rows(
        run_passage_dedup(table(spark, rows), length, tile_bytes=500),
        brute_force_dedup(rows, length),
    )


def test_partial_utf8_sequence_decodes_to_replacement_character(spark):
    result_df = remove_repeated_passages(
        table(spark, [(1, "abcé"), (2, "abcè!")]), length=4
    )
    assert_same_rows(result_df.select("doc_id", "text"), [(1, "abcé"), (2, "�!")])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_text(spark, rows):
    assert_same_rows(run_passage_dedup(table(spark, rows)), brute_force_dedup(rows, 50))


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*row[:3], len(row[3]), hashlib.sha256(row[4]).hexdigest())
        for row in brute_force_dedup(rows, 50)
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)

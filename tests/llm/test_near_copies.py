"""Test the grouped prefix-filter similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import string
from collections import Counter
from itertools import combinations

import pytest

from hirestrata.llm import queries
from hirestrata.llm.near_copies import (
    count_edges,
    drop_near_duplicates,
    find_near_duplicates,
    join_similar_sets,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    generate_words,
    table,
    with_conflicting_columns,
    split_words,
)

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_shingles(text, width=5):
    words = split_words((text or "").translate(ASCII_LOWERCASE_MAP))
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(" ".join(words[start : start + width]) for start in starts)


def linked(left, right, percent=75):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def count_neighbors(rows, percent=75, width=5):
    shingle_sets = [get_shingles(text, width) for _, text in rows]
    counts = (
        sum(linked(shingles, other, percent) for other in shingle_sets) - bool(shingles)
        for shingles in shingle_sets
    )
    return [
        (doc_id, len(shingles), count)
        for (doc_id, _), shingles, count in zip(rows, shingle_sets, counts)
    ]


def find_duplicate_clusters(rows, percent=75, width=5):
    """Return the near-duplicate clusters, each as a list of (doc_id, shingle count) pairs."""
    shingle_sets = [get_shingles(text, width) for _, text in rows]
    labels = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        sizes = sorted([len(left), len(right)])
        if sizes[0] and labels[i] != labels[j] and 100 * sizes[0] >= percent * sizes[1]:
            overlap = len(left & right)
            if 100 * overlap >= percent * (sum(sizes) - overlap):
                labels = [
                    labels[i] if label == labels[j] else label for label in labels
                ]
    clusters = {}
    for label, row, shingles in zip(labels, rows, shingle_sets):
        clusters.setdefault(label, []).append((row[0], len(shingles)))
    return list(clusters.values())


def smallest_id(members):
    return min((doc_id for doc_id, _ in members if doc_id is not None), default=None)


def brute_force_clusters(rows, **kwargs):
    return [
        (*member, smallest_id(members))
        for members in find_duplicate_clusters(rows, **kwargs)
        for member in members
    ]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1)
        )
    return words


def odd_rows():
    rng = random.Random(3)
    base_doc = generate_words(rng, 104)
    long_doc = generate_words(rng, 60_000)
    texts = [
        None,
        "",
        " \n",
        None,
        "one",
        "ONE\t",
        "one two",
        "two one",
        "É",
        "é",
        "a b c d e",
        "a b c d e a b c d e",
    ]
    # The first text has 100 shingles. Its Jaccard similarity is exactly 0.75 to the second and 0.74 to the third.
    texts += [
        " ".join(base_doc),
        " ".join(base_doc[:79]),
        " ".join(base_doc[26:]),
        "x" * 100_000 + "a",
        "x" * 100_000 + "b",
    ]
    texts += [
        " ".join(long_doc),
        " ".join(apply_random_edits(rng, long_doc, 500)),
        " ".join(long_doc[:30_000] + generate_words(rng, 30_000)),
    ]
    return [
        *enumerate(texts),
        (4, "one"),
        (4, "other text"),
        (None, "one two"),
        (None, "no id"),
        (None, "no id"),
    ]


def generate_near_duplicates(seed):
    rng = random.Random(seed)
    base_doc, chain_doc = generate_words(rng, 70), generate_words(rng, 80)
    texts = [apply_random_edits(rng, base_doc, rng.randint(1, 7)) for _ in range(250)]
    texts += [[*base_doc[:40], f"tail{i}"] for i in range(40)]
    texts += [chain_doc := apply_random_edits(rng, chain_doc, 1) for _ in range(40)]
    return list(enumerate(map(" ".join, rng.sample(texts, len(texts)))))


def test_clusters_match_brute_force_on_edge_cases(spark):
    assert_same_rows(
        find_near_duplicates(with_conflicting_columns(table(spark, odd_rows()))),
        brute_force_clusters(odd_rows()),
    )


@pytest.mark.parametrize(
    "percent, width, tile_shingles", [(75, 5, 1 << 20), (75, 5, 8000), (80, 2, 3000)]
)
def test_finds_sparse_and_chained_clusters_regardless_of_tile_size(
    spark, percent, width, tile_shingles
):
    rows = generate_near_duplicates(percent)
    result_df = find_near_duplicates(
        table(spark, rows), percent / 100, width, tile_shingles, block_bytes=20_000
    )
    assert_same_rows(
        result_df, brute_force_clusters(rows, percent=percent, width=width)
    )


@pytest.mark.parametrize(
    "percent, width, tile_shingles", [(75, 5, 1 << 20), (80, 2, 30_000)]
)
def test_join_returns_each_similar_pair_of_distinct_sets_once(
    spark, percent, width, tile_shingles
):
    rows = generate_near_duplicates(percent)
    rows += [(1000 + i, rows[i % 3][1]) for i in range(30)]
    join_result = join_similar_sets(
        table(spark, rows), percent / 100, width, tile_shingles, block_bytes=20_000
    )
    shingles_by_set_id = {
        row.set_id: get_shingles(dict(rows)[row.doc_id], width)
        for row in join_result.members.collect()
    }
    assert Counter(shingles_by_set_id.values()) == Counter(
        {get_shingles(text, width) for _, text in rows}
    )
    expected = [
        (left_id, right_id, len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in combinations(
            sorted(shingles_by_set_id.items()), 2
        )
        if linked(left, right, percent)
    ]
    assert_same_rows(join_result.pairs, expected)
    assert_same_rows(
        count_edges(join_result).drop("set_id"), count_neighbors(rows, percent, width)
    )


@pytest.mark.parametrize("rows", [odd_rows, list], ids=["odd", "empty"])
def test_neighbor_counts_match_brute_force_on_edge_cases(spark, rows):
    join_result = join_similar_sets(with_conflicting_columns(table(spark, rows())))
    assert_same_rows(count_edges(join_result).drop("set_id"), count_neighbors(rows()))


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(table(spark, odd_rows()))
    )
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    expected = Counter(
        (smallest_id(members), "own address")
        for members in find_duplicate_clusters(odd_rows())
    )
    assert (
        Counter((row.doc_id, row.address) for row in deduped_df.collect()) == expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_text(spark, rows):
    assert_same_rows(
        find_near_duplicates(table(spark, rows)), brute_force_clusters(rows)
    )


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(queries.near_copies(spark, sample_dir), brute_force_clusters(rows))

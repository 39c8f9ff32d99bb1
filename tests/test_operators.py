"""Tests that compare the generic operators with brute-force results on every size-dependent code path."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirestrata.operators.components import connected_components
from hirestrata.operators.dedup import (
    filter_new_rows,
    keep_first,
    keep_first_in_place,
    deduplicate_within_batches,
)
from hirestrata.operators.edit_distance import (
    MAX_VARIANT_NAME_LENGTH,
    find_fuzzy_matches,
)
from hirestrata.operators.joins import (
    BROADCAST_LIMIT_BYTES,
    semi_join_on_key,
    anti_join_on_key,
)
from hirestrata.operators.linear import iterate_linear
from hirestrata.operators.neighbours import nearest_neighbours
from hirestrata.operators.overlap import count_shared_items
from hirestrata.operators.quantiles import exact_quantiles
from hirestrata.operators.ranking import with_dense_rank
from hirestrata.operators.sessions import sessionize
from hirestrata.operators.slices import with_slices
from hirestrata.operators.terms import MAX_COMPILED_TERMS, with_term_tags
from hirestrata.operators.versions import build_version_history
from tests.compare import assert_same_rows, values
from tests.rows import parse_timestamp, make_df


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.mark.parametrize("limit", [BROADCAST_LIMIT_BYTES, 0])
def test_null_keys_are_deduplicated_within_batch_but_not_against_existing_rows(
    spark, limit
):
    batch_df = make_df(
        spark, list(zip(["a", None, "b", None, "a"], range(5))), "key string, place int"
    )
    existing_df = make_df(spark, [("a",), ("a",), (None,), ("c",)], "key string")
    assert values(keep_first(batch_df, ["key"], ["place"]), "place") == [0, 1, 2]
    assert values(filter_new_rows(batch_df, existing_df, "key", limit), "place") == [
        1,
        2,
        3,
    ]
    assert values(semi_join_on_key(existing_df, batch_df, "key", limit), "key") == [
        "a",
        "a",
        None,
    ]
    assert values(anti_join_on_key(existing_df, batch_df, "key", limit), "key") == ["c"]


def test_batch_deduplication_reduces_duplicates_and_keeps_distinct_rows(spark):
    df = spark.range(0, 60_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, NULL, string(id)) AS key", "1 AS other"
    )
    null_count, distinct_count = (
        deduplicate_within_batches(df)
        .selectExpr("count_if(key IS NULL)", "count(DISTINCT key)")
        .first()
    )
    assert 1 <= null_count <= 6 and distinct_count == 40_000


def test_slices_are_ordered_and_balanced_on_skewed_data(spark):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 5e4 + id / 1e9, id * id - 1e6) AS x"
    )
    slice_stats = (
        with_slices(df, F.col("x"))
        .groupBy("slice")
        .agg(F.count("*"), F.min("x"), F.max("x"))
        .collect()
    )
    _, sizes, lows, highs = zip(*sorted(slice_stats))
    assert max(sizes) < 1000 and all(high < low for high, low in zip(highs, lows[1:]))


def test_dense_ranks(spark, chance):
    rows = [
        (chance.choice(["a", "b", None]), chance.randrange(1, 30)) for _ in range(60)
    ]
    expected = [
        (key, count, 1 + len({c for k, c in rows if k == key and c > count}))
        for key, count in rows
    ]
    assert_same_rows(
        with_dense_rank(
            make_df(spark, rows, "key string, n long"), ["key"], "n", "rank"
        ),
        expected,
    )


def test_connected_components_on_path_star_and_cycle_graphs(spark, chance):
    components = [
        [f"{prefix}{i}" for i in chance.sample(range(99), 40)] for prefix in "chr"
    ]
    path, star, cycle = components
    edges = [
        *itertools.pairwise(path),
        *((star[0], node) for node in star),
        *itertools.pairwise(cycle + cycle),
    ]
    components_df = connected_components(
        make_df(spark, edges, "one string, other string"), "one", "other"
    )
    assert_same_rows(
        components_df,
        [(node, min(component)) for component in components for node in component],
    )


def edit_distance(source, target):
    previous_row = range(len(target) + 1)
    for i, source_char in enumerate(source, start=1):
        current_row = [i]
        for j, target_char in enumerate(target):
            current_row.append(
                min(
                    current_row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (source_char != target_char),
                )
            )
        previous_row = current_row
    return previous_row[-1]


def test_fuzzy_matching_finds_all_matches_at_any_name_length(spark, chance):
    alphabet = "abcé😀 "

    def apply_random_edits(name):
        for _ in range(chance.randrange(4)):
            pos = chance.randrange(len(name) + 1)
            name = (
                name[:pos]
                + chance.choice(["", "", *alphabet])
                + name[pos + chance.randrange(2) :]
            )
        return name

    lengths = [
        1,
        2,
        3,
        5,
        9,
        20,
        *range(MAX_VARIANT_NAME_LENGTH - 2, MAX_VARIANT_NAME_LENGTH + 4),
        70,
        130,
    ]
    candidates = {"".join(chance.choices(alphabet, k=length)) for length in lengths}
    names = {
        apply_random_edits(candidate)
        for candidate in sorted(candidates)
        for _ in range(15)
    }
    similar_length_pairs = (
        pair
        for pair in itertools.product(names, candidates)
        if abs(len(pair[0]) - len(pair[1])) <= 2
    )
    distances = [(*pair, edit_distance(*pair)) for pair in similar_length_pairs]
    matches_df = find_fuzzy_matches(
        make_df(spark, [*zip(names)], "name string"),
        make_df(spark, [*zip(candidates)], "candidate string"),
    )
    assert_same_rows(matches_df, [row for row in distances if row[2] <= 2])


def test_exact_quantiles(spark, chance):
    groups = {
        "spread": [chance.uniform(-1e6, 1e6) for _ in range(201)],
        "crowded": [5e4 + chance.randrange(40) / 100 for _ in range(300)],
        "two": [0.0, 10.0],
        None: [3.0],
    }
    rows = [
        (key, *value_and_count)
        for key, samples in groups.items()
        for value_and_count in Counter([*samples, None]).items()
    ]
    quantiles = {"lowest": 0.0, "quarter": 0.25, "median": 0.5, "highest": 1.0}
    counts_df = make_df(spark, rows, "key string, x double, copies long")
    expected = [
        (key, *np.quantile(samples, list(quantiles.values())).tolist())
        for key, samples in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(counts_df, ["key"], "x", "copies", quantiles), expected
    )


def test_sessionize_splits_only_when_gap_is_exceeded(spark, chance):
    gap = timedelta(days=3)
    intervals = [
        timedelta(0),
        timedelta(hours=30),
        gap,
        gap + timedelta(microseconds=1),
        3 * gap,
    ]
    events, expected = [], []
    for key in ("a", None):
        event_time = parse_timestamp("1969-11-20")
        expected.append([key, event_time, event_time, 0])
        for interval in [timedelta(0), *chance.choices(intervals, k=50)]:
            event_time += interval
            events.append((key, event_time))
            if interval > gap:
                expected.append([key, event_time, event_time, 0])
            expected[-1][2:] = event_time, expected[-1][3] + 1
    sessions_df = sessionize(
        make_df(spark, events, "key string, time timestamp_ntz"),
        ["key"],
        ["time"],
        gap.days,
    )
    assert_same_rows(
        sessions_df.select("key", "first.time", "last.time", "events"), expected
    )


def test_version_history_spans_slice_boundaries(spark, chance):
    observations, expected = [], []
    for key, count in [("hot", 300), ("few", 4), ("once", 1)]:
        times = [
            parse_timestamp("2026-03-07 22:00") + timedelta(minutes=offset)
            for offset in sorted(chance.sample(range(3000), count))
        ]
        states = chance.choices([None, "x", "y"], [1, 1, 8], k=count)
        observations += [(key, time, state) for time, state in zip(times, states)] * 2
        runs = [
            list(run)
            for _, run in itertools.groupby(zip(states, times), lambda pair: pair[0])
        ]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (key, i + 1, *run[0], end_times[i], len(run)) for i, run in enumerate(runs)
        ]
    observations_df = make_df(
        spark, observations, "key string, time timestamp_ntz, title string"
    )
    assert_same_rows(
        build_version_history(observations_df, "key", "time", ["title"]), expected
    )


@pytest.mark.parametrize(
    ("most_compiled", "whole_words"), [(MAX_COMPILED_TERMS, 0.5), (0, 0.5), (0, 1)]
)
def test_term_tagging_handles_overlaps_and_word_boundaries(
    spark, chance, most_compiled, whole_words
):
    def make_random_text(max_length):
        return "".join(
            chance.choices("aabé𝐚1²+😀. \n", k=chance.randrange(max_length + 1))
        )

    def matches_term(term, whole_word, text):
        positions = [
            pos for pos in range(len(text)) if term and text.startswith(term, pos)
        ]
        adjacent_chars = [
            text[:pos][-1:] + text[pos + len(term) :][:1] for pos in positions
        ]
        return any(
            not (whole_word and any(c.isalpha() or c.isdecimal() for c in chars))
            for chars in adjacent_chars
        )

    terms = [
        (make_random_text(5), chance.random() < whole_words, chance.randrange(150))
        for _ in range(200)
    ]
    texts = [
        None,
        "",
        *(make_random_text(30) for _ in range(80)),
        *(term for term, _, _ in terms[:20]),
    ]
    expected = [
        (text, sorted({tag for *term, tag in terms if matches_term(*term, text or "")}))
        for text in texts
    ]
    terms_df = make_df(spark, terms, "term string, whole_word boolean, tag int")
    tagged_df = with_term_tags(
        make_df(spark, [*zip(texts)], "text string"),
        "text",
        terms_df,
        "tags",
        most_compiled,
    )
    assert_same_rows(tagged_df, expected)


def test_shared_item_counts_when_owner_group_exceeds_block_size(spark, chance):
    owners_by_item = [
        range(12),
        range(12),
        *(chance.sample(range(6), chance.randint(1, 4)) for _ in range(40)),
    ]
    rows = [
        (f"{owner:02}", item)
        for item, owners in enumerate(owners_by_item)
        for owner in owners
    ]
    pair_counts = Counter(
        pair
        for owners in owners_by_item
        for pair in itertools.combinations(sorted(owners), 2)
    )
    overlap_df = count_shared_items(
        make_df(spark, rows, "owner string, item int"), "owner", "item", block_size=3
    )
    assert_same_rows(
        overlap_df,
        [
            (f"{left:02}", f"{right:02}", count)
            for (left, right), count in pair_counts.items()
        ],
    )


@pytest.mark.parametrize("broadcast_limit", [BROADCAST_LIMIT_BYTES, 0])
def test_linear_iteration_matches_brute_force(spark, chance, broadcast_limit):
    entries = [
        (step, *chance.choices("abcde", k=2), chance.random(), chance.random())
        for step in "xy" * 9
    ]
    steps, vector = "xyyxyxx", {"a": 1.0}
    for step in steps:
        previous_vector = vector
        vector = defaultdict(float)
        for _, source, target, weight, offset in (
            entry for entry in entries if entry[0] == step
        ):
            vector[target] += weight * previous_vector.get(source, 0) + offset
    matrix_df = make_df(
        spark,
        entries,
        "step string, source string, target string, weight double, offset double",
    )
    initial_df = make_df(spark, [("a", 1.0)], "node string, value double")
    assert_same_rows(
        iterate_linear(matrix_df, initial_df, list(steps), broadcast_limit),
        vector.items(),
    )


def make_vector_df(spark, vectors):
    rows = [(str(i), vector.tolist()) for i, vector in enumerate(vectors)]
    return make_df(spark, rows, "id string, vector array<double>")


def test_points_in_sparse_cells_get_requested_neighbour_count(spark):
    vectors = np.random.default_rng(2).random((600, 12)) ** 8
    neighbours_df = nearest_neighbours(
        make_vector_df(spark, vectors), count=9, tolerance=1, block_rows=64
    )
    assert_same_rows(
        neighbours_df.groupBy("id").agg(F.count_distinct("neighbour")),
        [(str(i), 9) for i in range(600)],
    )


def test_neighbours_are_exact_with_zero_tolerance(spark):
    vectors = np.vstack([np.random.default_rng(1).random((40, 4)), np.ones((20, 4))])
    points_df = make_vector_df(spark, vectors)
    rows = nearest_neighbours(points_df, count=3, tolerance=0, block_rows=8).collect()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosine_similarities = unit_vectors @ unit_vectors.T - 2 * np.eye(len(unit_vectors))
    assert (
        len(rows)
        == len({(row.id, row.neighbour) for row in rows})
        == 3 * len(unit_vectors)
    )
    for row in rows:
        assert row.similarity == pytest.approx(
            cosine_similarities[int(row.id), int(row.neighbour)]
        )
        assert row.similarity == pytest.approx(
            np.sort(cosine_similarities[int(row.id)])[-row.rank]
        )


@pytest.mark.parametrize("slots", [1, 4096])
def test_keep_first_in_place_is_exact_despite_bitmap_collisions(spark, slots):
    df = spark.range(0, 1000, numPartitions=4).selectExpr(
        "id", "string(nullif(id % 900, 7)) AS key"
    )
    assert_same_rows(
        keep_first_in_place(df, ["key"], [F.desc("id")], slots), df.filter("id >= 100")
    )

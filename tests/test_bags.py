"""Test the bag-of-words operators against counts computed in plain Python. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hirestrata.operators.bags import (
    build_word_bags,
    with_summed_rates,
    aggregate_word_totals,
)
from hirestrata.scratch import materialize
from hirestrata.session import unless_set
from tests.rows import make_df

WORDS = ["hives", "honey", "ovens", "crème", "1920"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    kinds = ["hot"] * 6 + ["rare", "", None]
    members = [*"abcdefgh", "", None]
    return [
        (rng.choice(kinds), rng.choice(members), rng.sample(WORDS, n % 4))
        for n in range(300)
    ]


@pytest.fixture(scope="module")
def counts(texts):
    counts = defaultdict(Counter)
    for kind, member, words in texts:
        counts[kind, member].update(["", *words])
    return counts


@pytest.fixture(scope="module")
def bags(spark, texts):
    texts_df = make_df(spark, texts, "kind string, member string, text array<string>")
    with unless_set(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        return materialize(build_word_bags(texts_df, ["kind", "member"], F.col("text")))


def test_builds_one_bag_per_group_across_arrow_batches(bags, counts):
    actual = bags.collect()
    assert len(actual) == len(counts)
    assert {
        (bag.kind, bag.member): dict(zip(bag.words.split(" "), bag.amounts))
        for bag in actual
    } == counts


def test_word_totals_apply_per_bag_exclusions(bags, counts):
    expected = Counter()
    for (kind, member), bag in counts.items():
        expected.update(
            {
                (kind, word or None): n
                for word, n in bag.items()
                if (member, word) != ("a", "honey")
            }
        )
    input_df = bags.withColumn(
        "barred", F.expr("if(member = 'a', array('honey', 'unused'), NULL)")
    )
    assert {
        (row.kind, row.word): row.amount
        for row in aggregate_word_totals(input_df, ["kind"], "barred").collect()
    } == expected


@pytest.mark.parametrize("tile_words", [10, 10_000])
def test_rates_are_summed_over_all_tiles_of_a_key(bags, counts, tile_words):
    expected = Counter()
    for (kind, _), bag in counts.items():
        expected.update({(kind, word): n / bag[""] for word, n in bag.items()})
    actual = with_summed_rates(bags, ["kind"], "member", tile_words).collect()
    assert len(actual) == len(counts)
    for bag in actual:
        assert bag.summed_rates == pytest.approx(
            [expected[bag.kind, word] for word in bag.words.split(" ")]
        )

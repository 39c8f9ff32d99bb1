"""Test the string kernel against its definition and the toxicity classifier on unseen text."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from hirestrata.llm import queries
from hirestrata.llm.sentences import split_sentences, deobfuscate_words
from hirestrata.llm.string_kernel import DECAY, KERNEL_DEGREE, MAX_GAP, LandmarkKernel
from hirestrata.llm.toxicity import drop_toxic, fit_toxicity, with_toxicity
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    generate_words,
    get_physical_plan,
    generate_text,
    table,
    with_conflicting_columns,
)

# The insults and their surrounding text are synthetic test data.
INSULTS = ["blockhead", "numbskull", "dimwit", "halfwit"]
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(5)
    texts = [(1000, None), (None, "no id")]
    labels = [(1000, 1), (None, 1), (0, 0), (1, None), (2, 7)]
    for doc_id in range(400):
        inserted_word = rng.choice(INSULTS) if doc_id % 4 == 0 else "table"
        texts.append(
            (
                doc_id,
                f"{generate_text(rng, 30)} {inserted_word} {generate_text(rng, 30)}",
            )
        )
        labels.append((doc_id, int(doc_id % 4 == 0)))
    return fit_toxicity(
        with_conflicting_columns(table(spark, texts * 2)),
        table(spark, labels, LABEL_SCHEMA),
    )


def compute_trigram_vector(word):
    padded_word, weights = f" {word} ", Counter()
    for positions in combinations(range(len(padded_word)), 3):
        if max(np.diff(positions)) <= MAX_GAP + 1:
            weights[
                tuple(padded_word[position] for position in positions)
            ] += DECAY ** (positions[2] - positions[0] - 2)
    norm = sum(weight**2 for weight in weights.values()) ** 0.5
    return Counter({trigram: weight / norm for trigram, weight in weights.items()})


def test_kernel_matches_reference_implementation():
    landmarks = ["dimwit", "banana", "a", "éclair", "猫猫"]
    words = [*landmarks, "", "dimxwit", "ananas", "zzz", "猫", "abcdefghijklmnopqrst"]
    expected = [
        [
            sum(
                weight * compute_trigram_vector(landmark)[trigram]
                for trigram, weight in compute_trigram_vector(word).items()
            )
            for landmark in landmarks
        ]
        for word in words
    ]
    actual = LandmarkKernel(landmarks).project(pa.array(words), np.eye(len(landmarks)))
    np.testing.assert_allclose(actual, np.array(expected) ** KERNEL_DEGREE, atol=1e-5)


def test_splits_sentences_and_deobfuscates_words():
    sentences = split_sentences(
        pa.array(["You D.i.m-w1t! So baaaad", None, " ", "d i m, too\nnext", "x"])
    )
    assert deobfuscate_words(sentences.words).to_pylist() == [
        "you",
        "dimwit",
        "so",
        "baad",
        "dim",
        "too",
        "next",
        "x",
    ]
    assert sentences.word_bounds.tolist() == [0, 2, 4, 6, 7, 8]
    assert sentences.text_bounds.tolist() == [0, 2, 2, 2, 4, 5]


@pytest.mark.parametrize(
    "written",
    [
        "BLOCKHEAD",
        "b l o c k h e a d",
        "n.u.m.b.s.k.u.l.l",
        "d1mw1t",
        "blockxhead",
        "numbsqkull",
        "numbskuuuuull",
    ],
)
def test_detects_obfuscated_insults(model, written):
    rng = random.Random(6)
    assert (
        model.scores(
            pa.array([f"{generate_text(rng, 40)} {written} {generate_text(rng, 40)}"])
        )[0]
        >= 0.5
    )


# Synthetic test cases: insults split by whitespace or punctuation.
@pytest.mark.parametrize(
    "written",
    [
        "dim wit",
        "hal/fwit",
        "dim,wit",
        "dim|wit",
        "D1M - w1t",
        "nu mb sk ull",
        "numbs qkull",
        "u r a d i m w i t o k",
    ],
)
def test_detects_insults_split_by_separators(model, written):
    rng = random.Random(6)
    assert (
        model.scores(
            pa.array([f"{generate_text(rng, 40)} {written} {generate_text(rng, 40)}"])
        )[0]
        >= 0.5
    )


def test_fragments_score_as_one_word_only_within_a_sentence(model):
    intact_score, split_score = replace(model, pooling=np.array([0.3, 0.3])).scores(
        pa.array(["dimwit", "dim wit"])
    )
    assert split_score == pytest.approx(intact_score, abs=1e-4)
    assert (
        model.scores(
            pa.array(["so dim. Wit helps", "so dim\nwit helps", "so dim", "wit helps"])
        ).max()
        < 0.5
    )


def test_projections_do_not_exceed_upper_bounds(model):
    rng = random.Random(8)
    words = [
        rng.choice(INSULTS)[rng.randrange(9) :] + word * rng.randrange(5)
        for word in generate_words(rng, 2000)
    ]
    words = pa.array([*words, *INSULTS, "", "猫"])
    assert (
        model.kernel.project(words, model.weights)
        <= model.kernel.ceilings(words, model.weights)
    ).all()


def test_scores_full_text_and_preserves_edge_case_rows(spark, model):
    long_text = generate_text(random.Random(7), 200_000)
    non_toxic_rows = [
        (1, None),
        (2, ""),
        (3, " .\n"),
        (4, long_text),
        (5, "z" * 50_000),
        (None, "block the head"),
        *[(6, "猫")] * 2,
    ]
    toxic_rows = [
        (7, f"{long_text} dimwit"),
        (8, f"{long_text.replace('.', '')} halfwit"),
        (9, "numbskull"),
    ]
    documents_df = with_conflicting_columns(table(spark, non_toxic_rows + toxic_rows))
    scored_rows = with_toxicity(documents_df, model, "score").collect()
    assert len(scored_rows) == 11 and all(0 <= row.score <= 1 for row in scored_rows)
    assert {row.doc_id for row in scored_rows if row.score >= 0.5} == {7, 8, 9}
    filtered_df = drop_toxic(documents_df, model)
    assert filtered_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
    ] and filtered_df.count() == len(non_toxic_rows)
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(2, 1), (3, 0)], [(2, 1), (1, 0)]])
def test_uninformative_labels_flag_no_documents(spark, labels):
    documents_df = table(spark, [(1, "some text"), (2, ""), (3, " ")])
    untrained_model = fit_toxicity(documents_df, table(spark, labels, LABEL_SCHEMA))
    assert drop_toxic(documents_df, untrained_model).count() == 3
    assert with_toxicity(table(spark, []), untrained_model).isEmpty()


def test_held_out_accuracy_on_sample_data(spark, data_root):
    """Measure recall on prose only: some junk documents (quality 0) are labelled toxic but no longer contain an insult."""
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    held_out_rows = (
        scored_df.filter("held_out")
        .join(queries.read_table(spark, data_dir, "documents"), "doc_id")
        .collect()
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted)
        for row in held_out_rows
        if row.quality or not row.toxic
    )
    assert np.mean([row.toxic == row.predicted for row in held_out_rows]) >= 0.985
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    ), confusion_matrix
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0], confusion_matrix

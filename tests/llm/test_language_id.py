import random
from itertools import product

import numpy as np
import pytest

from gaugelake.llm.chain import forward_backward
from gaugelake.llm.language_id import fit_language_model, identify_languages
from tests.llm.support import EDGE_CASE_ROWS, to_multiset, make_corpus_df, job

# Three synthetic languages with overlapping syllables.
SYLLABLES = {
    "aa": "th er on an ing ly",
    "bb": "sch en ung an ie ö",
    "cc": "ción os an er ña do",
}


def generate_text(language, seed, n_words):
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def get_language(doc_id):
    return ["aa", "aa", "aa", "bb", "cc"][doc_id % 5]


MIXED_LANGUAGE_PARTS = [
    generate_text("aa", 1, 20),
    generate_text("cc", 2, 60),
    generate_text("bb", 3, 20),
]
TRAINING_ROWS = [
    *((n, generate_text(get_language(n), n, 80), get_language(n)) for n in range(60)),
    (60, None, "dd"),
    (61, "x", None),
]
HELD_OUT_ROWS = [
    *((n, generate_text(get_language(n), n, 12)) for n in range(100, 200)),
    (200, " ".join(MIXED_LANGUAGE_PARTS)),
    (201, "́ ²"),
]


@job
def identified(spark):
    model = fit_language_model(
        make_corpus_df(
            spark,
            [*TRAINING_ROWS, TRAINING_ROWS[0], (None, *TRAINING_ROWS[1][1:])],
            more=["lang"],
        )
    )
    return (
        model,
        identify_languages(
            make_corpus_df(spark, [*HELD_OUT_ROWS, *EDGE_CASE_ROWS]), model
        ).collect(),
    )


@job
def identified_without_training(spark):
    model = fit_language_model(make_corpus_df(spark, [], more=["lang"]))
    return [
        identify_languages(make_corpus_df(spark, rows), model).collect()
        for rows in (HELD_OUT_ROWS[:2], [])
    ]


def test_posteriors_and_transition_counts_match_brute_force():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 6))
    transitions = rng.normal(size=(3, 3))
    is_first = np.array([1, 0, 0, 1, 1, 0], bool)
    posteriors = np.zeros((3, 6))
    transition_counts = np.zeros((3, 3))
    for labels in product(range(3), repeat=6):
        label_pairs = [(labels[i - 1], labels[i]) for i in np.flatnonzero(~is_first)]
        weight = np.exp(
            scores[labels, range(6)].sum()
            + sum(transitions[pair] for pair in label_pairs)
        )
        posteriors[labels, range(6)] += weight
        for pair in label_pairs:
            transition_counts[pair] += weight
    actual = forward_backward(scores, transitions, is_first)
    total_weight = posteriors[:, 0].sum()
    assert actual[0] == pytest.approx(posteriors / total_weight) and actual[
        1
    ] == pytest.approx(transition_counts / total_weight)


def test_strong_self_transitions_propagate_evidence_across_entire_chain():
    scores = np.zeros((2, 500))
    scores[0, 0], scores[1, -1] = 3, 1
    posteriors, _ = forward_backward(scores, 40 * np.eye(2), np.arange(500) == 0)
    assert posteriors[0] == pytest.approx(1 / (1 + np.exp(-2)))


def test_identifies_language_of_held_out_texts(identified):
    model, rows = identified
    assert model.languages == ["aa", "bb", "cc"]
    assert all(
        row.lang_pred == get_language(row.doc_id)
        for row in rows
        if row.doc_id in range(100, 200)
    )


def test_mixed_language_text_is_segmented_at_language_boundaries(identified):
    row = next(row for row in identified[1] if row.doc_id == 200)
    assert (row.lang_pred, row.score) == ("cc", pytest.approx(0.6, abs=0.05))
    assert [segment.lang for segment in row.stretches] == ["aa", "cc", "bb"]
    assert [segment.end for segment in row.stretches] == pytest.approx(
        np.cumsum([*map(len, MIXED_LANGUAGE_PARTS)]), abs=15
    )


def test_texts_without_letters_are_undetermined(identified):
    rows = identified[1]
    assert len(rows) == len(HELD_OUT_ROWS) + len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in rows
    )
    undetermined = to_multiset(
        (row.doc_id, row.score) for row in rows if row.lang_pred == "und"
    )
    assert undetermined == to_multiset(
        (doc_id, 0) for doc_id in (201, 9000, 9001, 9002, None, -5)
    )


def test_empty_tables(identified_without_training):
    predictions, empty_input_predictions = identified_without_training
    assert [(row.lang_pred, row.score) for row in predictions] == [
        ("und", 0)
    ] * 2 and empty_input_predictions == []

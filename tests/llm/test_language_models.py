import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gaugelake.llm import context_tree
from gaugelake.llm.context_tree import score_context_tree
from gaugelake.llm.unigram import score_unigrams
from gaugelake.workspace import materialize
from tests.llm.support import EDGE_CASE_ROWS, make_corpus_df, job, generate_prose
from tests.support.rows import get_executed_plan

CONTEXT_DEPTH = 2
ROWS = [
    (0, "abab ABAB cab"),
    (1, "abc é abc"),
    (1, "abc é abc"),
    (2, ""),
    (10, "abca"),
    (11, "zé"),
    (None, None),
]


def get_bit_contexts(text):
    """Yield ``(prefix, context, bit)`` per bit: its byte's earlier bits, the preceding bytes (nearest first), its value."""
    data = b"\xff" * CONTEXT_DEPTH + (text or "").encode().lower() + b"\xff"
    for i in range(CONTEXT_DEPTH, len(data)):
        bits = f"{data[i]:08b}"
        yield from (
            (bits[:n], data[i - CONTEXT_DEPTH : i][::-1], int(bits[n]))
            for n in range(8)
        )


def compute_weighted_probability(observations, depth=0):
    """Compute context tree weighting by definition: average a node's KT estimate and the product over its children."""
    estimate = 1
    counts = [0, 0]
    children = defaultdict(list)
    for context, bit in observations:
        estimate *= (counts[bit] + 0.5) / (sum(counts) + 1)
        counts[bit] += 1
        children[context[: depth + 1]].append((context, bit))
    if depth == CONTEXT_DEPTH:
        return estimate
    return (
        estimate
        + math.prod(
            compute_weighted_probability(child, depth + 1)
            for child in children.values()
        )
    ) / 2


def sort_rows(rows):
    return sorted(map(tuple, rows), key=lambda row: (str(row[0]), *row[1:]))


@job
def tree_scores(spark):
    return score_context_tree(
        make_corpus_df(spark, ROWS),
        F.col("doc_id") < 10,
        CONTEXT_DEPTH,
        max_broadcast_keys=8,
    ).collect()


@job
def untrained_tree_scores(spark):
    return score_context_tree(
        make_corpus_df(spark, EDGE_CASE_ROWS), F.lit(False), depth=1
    ).collect()


@job
def unigram_scores(spark):
    return score_unigrams(
        make_corpus_df(spark, [(0, generate_prose(0)), *EDGE_CASE_ROWS]),
        F.col("doc_id") != 9005,
        20,
    ).collect()


@job
def no_model_scores(spark):
    empty_df = make_corpus_df(spark, [])
    return (
        score_context_tree(empty_df, F.lit(True), depth=1).collect()
        + score_unigrams(empty_df, F.lit(True)).collect()
    )


def test_code_lengths_match_weighted_probability_ratios(tree_scores):
    trees = defaultdict(list)
    for prefix, context, bit in (
        observation for _, text in ROWS[:4] for observation in get_bit_contexts(text)
    ):
        trees[prefix].append((context, bit))

    def compute_code_length(text):
        probs_after = (
            compute_weighted_probability([*trees[prefix], (context, bit)])
            for prefix, context, bit in get_bit_contexts(text)
        )
        probs_before = (
            compute_weighted_probability(trees[prefix])
            for prefix, _, _ in get_bit_contexts(text)
        )
        return sum(map(math.log2, probs_before)) - sum(map(math.log2, probs_after))

    assert {row.doc_id: row.bits for row in tree_scores} == pytest.approx(
        {doc_id: compute_code_length(text) for doc_id, text in ROWS}
    )
    assert all(
        row.log10_probability == pytest.approx(math.log10(2**-row.bits))
        for row in tree_scores
    )


def test_untrained_model_scores_eight_bits_per_byte(untrained_tree_scores):
    expected = [
        (doc_id, len((text or "").encode()) + 1) for doc_id, text in set(EDGE_CASE_ROWS)
    ]
    assert sort_rows(
        (row.doc_id, row.n_bytes) for row in untrained_tree_scores
    ) == sort_rows(expected)
    assert all(row.bits_per_byte == pytest.approx(8) for row in untrained_tree_scores)


def test_unigram_scores_match_reference_implementation(unigram_scores):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    rows = [(0, generate_prose(0)), *EDGE_CASE_ROWS]
    counts = Counter(
        token
        for doc_id, text in rows
        if doc_id not in (None, 9005)
        for token in tokenize(text)
    )
    total, expected = counts.total(), []
    for doc_id, text in set(rows):
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), total, score)
        )
    actual = sort_rows((row.doc_id, *row[3:]) for row in unigram_scores)
    assert actual == [
        (*row[:-1], pytest.approx(row[-1])) for row in sort_rows(expected)
    ]


def test_model_is_not_collected_or_broadcast(spark, monkeypatch, tree_scores):
    docs_df = make_corpus_df(spark.newSession(), ROWS)
    plans = []
    collecting_sessions = []
    original_to_arrow = type(docs_df).toArrow
    monkeypatch.setattr(
        type(docs_df),
        "toArrow",
        lambda df: collecting_sessions.append(df.sparkSession) or original_to_arrow(df),
    )
    monkeypatch.setattr(
        context_tree,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or materialize(df),
    )
    scores_df = score_context_tree(
        docs_df, F.col("doc_id") < 10, CONTEXT_DEPTH, max_broadcast_keys=20
    )
    assert docs_df.sparkSession not in collecting_sessions
    assert plans and not any(
        "Broadcast" in plan for plan in [*plans, get_executed_plan(scores_df)]
    )
    expected = {row.doc_id: row.bits for row in tree_scores}
    assert {row.doc_id: row.bits for row in scores_df.collect()} == pytest.approx(
        expected
    )


def test_empty_table(no_model_scores):
    assert no_model_scores == []

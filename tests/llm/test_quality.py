import duckdb
import numpy as np
import pyarrow as pa
import pytest

from gaugelake.llm.attention import GatedAttention
from gaugelake.llm.quality_classifier import (
    fit_quality_model,
    filter_by_quality,
    score_quality,
)
from gaugelake.llm.quality_rules import LabelModel, score_by_rules
from gaugelake.llm.queries import TEXT_STATISTICS_SQL
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    to_multiset,
    make_corpus_df,
    job,
    generate_prose,
    words,
)


def generate_corrupted_text(seed, n_words=100):
    """Generate deliberately corrupted text in one of three styles, selected by ``seed``."""
    clean_words = words(seed, n_words)
    return [
        " ".join(f"{word}###" for word in clean_words),
        " | ".join(clean_words),
        "!! ".join(clean_words).upper(),
    ][seed % 3]


# Every third document has one corrupted passage among many clean ones, which is the only reason it is labeled 0.
MIXED_QUALITY_ROWS = [
    (
        n,
        f"{generate_prose(n, n % 40)} {generate_corrupted_text(n // 3) if n % 3 == 0 else ''} {generate_prose(-n, 20)}",
    )
    for n in range(300)
]
LABELS = [
    *((n, int(n % 3 > 0)) for n in range(200)),
    (1, 1),
    (9003, 0),
    (9003, 1),
    (9004, None),
    (None, 1),
    (77777, 0),
]
QUALITY_RULE_ROWS = [
    *(
        (n, generate_corrupted_text(n) if n < 30 else generate_prose(n))
        for n in range(200)
    ),
    (200, generate_prose(200).upper()),
    (201, "a b c d e f\n\n \n \na b c d e f\na b c d e f\r\n<a> & $"),
    *EDGE_CASE_ROWS,
]


@job
def classified(spark):
    docs_df = make_corpus_df(spark, [*MIXED_QUALITY_ROWS, *EDGE_CASE_ROWS])
    model = fit_quality_model(
        docs_df,
        spark.createDataFrame(LABELS, "doc_id long, quality int"),
        max_documents=180,
    )
    return (
        model,
        score_quality(docs_df, model).collect(),
        filter_by_quality(docs_df, model).collect(),
    )


@job
def classified_without_labels(spark):
    docs_df = make_corpus_df(spark, EDGE_CASE_ROWS[:4])
    model = fit_quality_model(
        docs_df, spark.createDataFrame([], "doc_id long, quality int")
    )
    return (
        score_quality(docs_df, model).collect(),
        filter_by_quality(docs_df, model).count(),
    )


@job
def judged(spark):
    return score_by_rules(make_corpus_df(spark, QUALITY_RULE_ROWS))[0].collect()


@job
def nothing_judged(spark):
    return score_by_rules(make_corpus_df(spark, []))[0].collect()


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = GatedAttention(
        *(rng.normal(size=weights.shape) for weights in GatedAttention.initial(4, 3, 2))
    )
    instances = rng.normal(size=(8, 4))
    bag_sizes = np.array([1, 4, 3])
    labels = np.array([1, 0, 1])

    def compute_loss():
        return -np.log(
            np.abs(1 - labels - network.forward(instances, bag_sizes).scores)
        ).mean()

    for weights, gradients in zip(
        network, network.gradient(instances, bag_sizes, labels)
    ):
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-4
            )


def test_detects_single_corrupted_passage_in_held_out_documents(classified):
    model, scored_rows, _ = classified
    held_out = [row for row in scored_rows if row.doc_id in range(200, 300)]
    assert model.n_examples == 180
    assert (
        np.mean([(row.score >= 0.7) == (row.doc_id % 3 > 0) for row in held_out])
        >= 0.97
    )

    for row in (row for row in held_out if row.doc_id % 3 == 0):
        n_prefix_words = len(generate_prose(row.doc_id, row.doc_id % 40).split())
        n_corrupted_words = len(generate_corrupted_text(row.doc_id // 3).split())
        words_per_passage = len(MIXED_QUALITY_ROWS[row.doc_id][1].split()) / len(
            row.attention
        )
        assert (
            n_prefix_words - words_per_passage
            <= np.argmax(row.attention) * words_per_passage
            <= n_prefix_words + n_corrupted_words
        )


def test_scores_every_row_and_filters_by_threshold(classified):
    _, scored_rows, filtered_rows = classified
    assert len(scored_rows) == len(MIXED_QUALITY_ROWS) + len(EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and sum(row.attention) == pytest.approx(1, abs=1e-4)
        for row in scored_rows
    )
    assert to_multiset(row[:1] for row in filtered_rows) == to_multiset(
        row[:1] for row in scored_rows if row.score >= 0.7
    )
    assert filtered_rows[0].__fields__ == ["doc_id", "text", *CONFLICTING_COLUMNS]


def test_keeps_all_documents_when_labels_are_empty(classified_without_labels):
    scored_rows, n_retained = classified_without_labels
    assert [row.score for row in scored_rows] == [0.5] * 4 and n_retained == 4


def test_expectation_maximization_recovers_rule_accuracies():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.99, 0.9, 0.8, 0.95, 0.6])
    accuracy_on_bad = np.array([0.7, 0.9, 0.85, 0.4, 0.55])
    is_good = rng.random((60_000, 1)) < 0.7
    is_correct = rng.random((60_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_good == is_correct, 1, -1) * (rng.random((60_000, 5)) < 0.8)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.prior == pytest.approx(0.7, abs=0.02)
    assert [*model.accuracy_on_good, *model.accuracy_on_bad] == pytest.approx(
        [*accuracy_on_good, *accuracy_on_bad], abs=0.02
    )


def test_rejects_corrupted_text_but_tolerates_one_failed_rule(judged):
    rows_by_id = {row.doc_id: row for row in judged}
    assert [n for n in range(201) if rows_by_id[n].p_good < 0.5] == [*range(30)]
    assert rows_by_id[200].votes.count(-1) == 1
    assert [rows_by_id[n].p_good for n in (9000, 9001, 9002)] == [0, 0, 0]


def test_statistics_match_sql(judged):
    documents = pa.table(
        {
            "doc_id": range(len(QUALITY_RULE_ROWS)),
            "text": [text for _, text in QUALITY_RULE_ROWS],
        }
    )
    expected = (
        duckdb.connect()
        .register("documents", documents)
        .sql(TEXT_STATISTICS_SQL)
        .fetchall()
    )
    assert to_multiset(row[:6] for row in judged) == to_multiset(
        (QUALITY_RULE_ROWS[i][0], *counts) for i, *counts in expected
    )


def test_empty_table(nothing_judged):
    assert nothing_judged == []

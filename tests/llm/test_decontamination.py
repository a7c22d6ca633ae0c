import numpy as np

from gaugelake.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    flag_contaminated,
    smith_waterman,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    make_corpus_df,
    job,
    generate_prose,
    words,
)

ITEM = words("item", 40)
LONG_ITEM = words("long item", 300)
LEAKED_OFTEN = words("often", 20)
ITEMS = [
    (1, ITEM),
    (1, ITEM),
    (2, LONG_ITEM),
    (3, LEAKED_OFTEN),
    (4, ["the", "of"]),
    (5, []),
    (None, words("no", 20)),
]
BENCHMARK = [*((item_id, " ".join(item)) for item_id, item in ITEMS), (6, None)]

# Some copies are deliberately edited to exercise fuzzy matching.
LEAKED_COPIES = {
    0: (1, ITEM),
    1: (1, [f"{word.upper()}," for word in ITEM]),
    2: (1, ["changed" if i % 4 == 3 else word for i, word in enumerate(ITEM)]),
    3: (
        1,
        [
            f"{word} added" if i % 6 == 0 else word
            for i, word in enumerate(ITEM)
            if i % 11
        ],
    ),
    4: (1, ITEM[20:] + ITEM[:20]),
    5: (2, LONG_ITEM[200:240]),
    6: (None, words("no", 20)),
    **{doc_id: (3, LEAKED_OFTEN) for doc_id in range(100, 200)},
}
ROWS = [
    *(
        (n, " ".join([*words(n, 100 + n), *leaked_words, *words(-n - 1, 30)]))
        for n, (_, leaked_words) in LEAKED_COPIES.items()
    ),
    (7, f"{LONG_TEXT} {' '.join(ITEM)}"),
    (8, " ".join([*words(8, 30), *ITEM[:5], *words(-9, 30)])),
    *((doc_id, generate_prose(doc_id)) for doc_id in range(10, 60)),
    *EDGE_CASE_ROWS,
]


def compute_best_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal = scores[i, j] + (MATCH if item[i] == passage[j] else MISMATCH)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
        )
    return scores.max()


@job
def flagged(spark):
    benchmark_df = spark.createDataFrame(BENCHMARK, "item_id long, text string")
    return flag_contaminated(make_corpus_df(spark, ROWS), benchmark_df).collect()


@job
def flagged_without_items(spark):
    return flag_contaminated(
        make_corpus_df(spark, ROWS[:3]),
        spark.createDataFrame([], "item_id long, text string"),
    ).collect()


def test_smith_waterman_matches_reference_implementation():
    rng = np.random.default_rng(1)
    items = rng.integers(4, size=(60, 12))
    passages = rng.integers(4, size=(60, 25))
    for item, passage, score, start, end in zip(
        items, passages, *smith_waterman(items, passages)
    ):
        assert (
            score
            == compute_best_alignment_score(item, passage)
            == compute_best_alignment_score(item, passage[start:end])
        )


def test_flags_exact_edited_and_frequent_copies_without_false_positives(flagged):
    expected = {doc_id: item_id for doc_id, (item_id, _) in LEAKED_COPIES.items()} | {
        7: 1
    }
    assert {row.doc_id: row.item_id for row in flagged if row.contaminated} == expected
    assert to_multiset([row.doc_id] for row in flagged) == to_multiset(
        row[:1] for row in ROWS
    )


def test_alignment_reports_match_position_and_similarity(flagged):
    rows_by_id = {row.doc_id: row for row in flagged}
    assert (
        rows_by_id[0].similarity,
        rows_by_id[0].first_word,
        rows_by_id[0].end_word,
        rows_by_id[0].n_items,
    ) == (1, 100, 140, 1)
    assert 0.5 < rows_by_id[2].similarity < 0.8
    assert all(
        (rows_by_id[n].similarity, rows_by_id[n].first_word) == (1, 100 + n)
        for n in range(100, 200)
    )


def test_empty_benchmark(flagged_without_items):
    assert [row.contaminated for row in flagged_without_items] == [False] * 3

import re

from gaugelake.llm.span_dedup import SpanRule, remove_repeated_spans
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_corpus_df,
    job,
    generate_prose,
)

SHARED_TEXT = generate_prose("shared", 5)
ROWS = [
    (3, f"{generate_prose(3)} {SHARED_TEXT}\nThe last line."),
    (1, f"{generate_prose(1)}\n{SHARED_TEXT}"),
    (2, SHARED_TEXT.replace(" ", "  ")),
    (4, f"Yes. No. Maybe. {generate_prose(4)}"),
    (5, f"Yes. No. Maybe. {generate_prose(5)}"),
    (6, f"{generate_prose(6, 3)} Something between. {generate_prose(6, 3)}"),
    *(
        (
            number,
            f"{generate_prose(number, 2)} {generate_prose('common', 3)} {generate_prose(number % 7, 3)}",
        )
        for number in range(10, 60)
    ),
    *EDGE_CASE_ROWS,
]


def get_expected_deduplicated_text(rows, rule=SpanRule()):
    """Yield (doc_id, text) with repeated spans and whitespace removed, computed by brute force."""
    first_doc_id_by_span = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        segments = re.split(
            r"\n|(?<=[.!?…])(?=\s)|(?<=[。！？])", text or "", flags=re.ASCII
        )
        sentences = [
            *filter(
                None,
                (re.sub(r"\s", "", segment, flags=re.ASCII) for segment in segments),
            )
        ]
        seen_in_doc, removed_indices = set(), set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = tuple(sentences[start:end])
                n_chars = sum(map(len, span))
                if (
                    n_chars >= rule.enough_chars
                    or n_chars >= rule.min_chars
                    and len(span) >= rule.n_sentences
                ):
                    if (
                        span in seen_in_doc
                        or first_doc_id_by_span.setdefault(span, doc_id) != doc_id
                    ):
                        removed_indices.update(range(start, end))
                    seen_in_doc.add(span)
                    break
        yield doc_id, "".join(
            sentence
            for index, sentence in enumerate(sentences)
            if index not in removed_indices
        )


@job
def deduplicated(spark):
    return remove_repeated_spans(make_corpus_df(spark, ROWS), max_hot_keys=2).collect()


@job
def nothing_deduplicated(spark):
    return remove_repeated_spans(make_corpus_df(spark, [])).collect()


def test_matches_brute_force(deduplicated):
    actual = [
        (row.doc_id, re.sub(r"\s", "", row.text, flags=re.ASCII))
        for row in deduplicated
    ]
    assert to_multiset(actual) == to_multiset(get_expected_deduplicated_text(ROWS))


def test_keeps_only_first_occurrence_of_each_span(deduplicated):
    texts = {row.doc_id: row.text for row in deduplicated}
    assert texts[2] == ""
    assert texts[3] == f"{generate_prose(3)}\nThe last line."
    assert texts[6] == f"{generate_prose(6, 3)} Something between. "


def test_non_duplicate_and_edge_case_rows_are_unchanged(deduplicated):
    unchanged = to_multiset(
        (row.doc_id, row.text)
        for row in deduplicated
        if row.n_removed_chars == row.n_repeated_spans == 0
    )
    assert unchanged >= to_multiset(
        (doc_id, text or "") for doc_id, text in [ROWS[1], *ROWS[3:5], *EDGE_CASE_ROWS]
    )


def test_empty_table(nothing_deduplicated):
    assert nothing_deduplicated == []

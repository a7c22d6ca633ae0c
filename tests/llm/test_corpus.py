"""Tests for the corpus pipeline, and for queries validated against the sample tables."""

import hashlib
import os
import re
import zlib
from operator import itemgetter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq

import corpus_pipeline
from gaugelake.llm import queries
from gaugelake.workspace import materialize, new_folder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_corpus_df,
    job,
    plain_ids,
    generate_prose,
    words,
)

BENCHMARK_ITEM = " ".join(words("item", 30))
# The low-quality text and the credential are synthetic test data.
ROWS = [
    *(
        (n, " | ".join(words(n, 90)) if n % 4 == 0 else generate_prose(n))
        for n in range(100)
    ),
    (100, generate_prose(1)),
    (101, f"{generate_prose(101)} {BENCHMARK_ITEM}"),
    (102, f"{generate_prose(102, 20)} password = madeup123 {generate_prose(-102, 20)}"),
    *EDGE_CASE_ROWS,
]


def get_sample_folder():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


def sample(table_name):
    return pq.read_table(f"{get_sample_folder()}/{table_name}.parquet")


def read_column_by_id(table_name, column):
    return dict(
        zip(*sample(table_name).select(["doc_id", column]).to_pydict().values())
    )


def write_tables(spark, labels, benchmark_items):
    folder = new_folder(spark, "tables")
    spark.createDataFrame(labels, "doc_id long, quality int").coalesce(1).write.parquet(
        f"{folder}/labels.parquet"
    )
    spark.createDataFrame(benchmark_items, "item_id long, text string").coalesce(
        1
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@job
def stage_results(spark):
    labels = [
        *((n, int(n % 4 > 0)) for n in range(100)),
        *((n, 1) for n in range(9000, 9009)),
    ]
    folder = write_tables(spark, labels, [(1, BENCHMARK_ITEM)])
    results = []
    rows = [
        (doc_id, text, None, None, None if text is None else str(len(text)))
        for doc_id, text in ROWS
    ]
    docs_df = make_corpus_df(spark, rows, corpus_pipeline.COLUMNS[2:])
    for _, stage in corpus_pipeline.STAGES:
        output_df = materialize(stage(spark, docs_df, folder))
        results.append(output_df.collect())
        docs_df = output_df.selectExpr(
            "*", "0 AS doc_no", "0 AS old_length", "0 AS findings", "0 AS TEXT"
        )
    return results


@job
def pipeline_on_nothing(spark):
    folder = write_tables(spark, [], [])
    queries.read_table(spark, get_sample_folder()).limit(0).write.parquet(
        f"{folder}/documents.parquet"
    )
    return corpus_pipeline.run(spark, folder).collect()


@job
def sample_results(spark):
    selected_queries = (
        queries.secret_findings,
        queries.quality_scores,
        queries.rule_verdicts,
        queries.document_languages,
    )
    return {
        query: query(spark, get_sample_folder()).collect() for query in selected_queries
    }


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(stage_results):
    filtered_ids, deduplicated_ids, decontaminated_ids, redacted_ids, packed_ids = (
        {row.doc_id for row in rows} for rows in stage_results
    )
    assert filtered_ids & set(range(103)) == {
        n for n in range(103) if n % 4 or n == 100
    }
    assert (filtered_ids - deduplicated_ids) & set(range(103)) == {100}
    assert deduplicated_ids - decontaminated_ids == {101}
    assert decontaminated_ids == redacted_ids == packed_ids >= {9005, 9007, None}
    assert all(
        tuple(rows[0].__fields__) == corpus_pipeline.COLUMNS
        for rows in stage_results[:-1]
    )
    assert [row.doc_id for row in stage_results[1]].count(9007) == 1


def test_packed_token_ids_match_redacted_text(stage_results):
    redacted, packed = (
        next(row for row in rows if row.doc_id == 102) for rows in stage_results[-2:]
    )
    assert redacted.text == ROWS[102][1].replace(
        "madeup123", "[REDACTED]"
    ) and redacted.n_chars == len(redacted.text)
    assert np.frombuffer(packed.ids, "<u4").tolist() == plain_ids(redacted.text)
    assert packed.ids_crc32 == zlib.crc32(packed.ids)


def test_empty_tables(pipeline_on_nothing):
    assert pipeline_on_nothing == []


def test_secret_digests_match_reference_regexes(sample_results):
    assign_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = [
        ("assign", assign_pattern, 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    texts = read_column_by_id("documents", "text")
    rows = sample_results[queries.secret_findings]
    for row in rows:
        text = texts[row.doc_id]
        matches = (
            (kind, match, min_length)
            for kind, pattern, min_length in patterns
            for match in re.finditer(pattern, text)
        )
        spans = sorted(
            (
                (kind, *match.span())
                for kind, match, min_length in matches
                if len(match[1]) >= min_length
            ),
            key=itemgetter(1),
        )
        formatted_spans = ["{}:{}:{}".format(*span) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert row.n_assign + row.n_access + row.n_hex == len(spans) and set(
            formatted_spans
        ) <= set(row.spans.split(","))
    assert len(rows) == len(texts) and any(row.n_assign for row in rows)


def test_held_out_quality_labels_are_predicted(sample_results):
    labels = read_column_by_id("labels", "quality")
    rows = sample_results[queries.quality_scores]
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) > 0.97


def test_rules_match_sql_and_agree_with_unseen_labels(sample_results):
    labels = read_column_by_id("labels", "quality")
    rows = sample_results[queries.rule_verdicts]
    expected = (
        duckdb.connect()
        .register("documents", sample("documents"))
        .sql(queries.TEXT_STATISTICS_SQL)
        .fetchall()
    )
    assert to_multiset(row[:6] for row in rows) == to_multiset(expected)
    eval_rows = [row for row in rows if row.doc_id in labels and not row.base_failed]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) > 0.98


def test_held_out_languages_are_predicted(sample_results):
    languages = read_column_by_id("documents", "lang")
    rows = sample_results[queries.document_languages]
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )

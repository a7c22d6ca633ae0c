"""Tests for shuffles and edge cases when upserting into existing month partitions and comparing store snapshots."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gaugelake import LoadSettings, ReadingStore
from gaugelake.operators.lookup import BROADCAST_LIMIT_SETTING
from gaugelake.operators.reshape import READ_ORDER_TYPE
from gaugelake.operators.sizing import TASK_BYTES_SETTING
from gaugelake.plans import intake
from gaugelake.plans.load import load_files, upsert_lines
from gaugelake.reports.store import compare_stores
from gaugelake.sources.snapshot import FILES_SCHEMA
from tests.support.handmade import make_export
from tests.support.rows import (
    assert_same_rows,
    make_df,
    make_readings_df,
    get_shuffled_columns,
)

TIMESTAMP = "2025-01-01T00:00:00"
HEADER = [",1,2", ",a,b", ",u,u"]
A = "1<|>a<|>u"
B = "2<|>b<|>u"
MARCH = datetime(2025, 3, 1)
APRIL = datetime(2025, 4, 1)


def make_files_df(spark, **bodies):
    files = [
        (f"{name}_USER.csv", APRIL, make_export(*lines, header=HEADER))
        for name, lines in bodies.items()
    ]
    return make_df(spark, files, FILES_SCHEMA)


def read_stored_readings(store):
    return store.read().select("reading_time", "item", "reading_value")


@pytest.fixture
def store(spark, tmp_path):
    store = ReadingStore(spark, tmp_path / "store")
    store.create(
        make_readings_df(
            spark,
            [
                (time, item, "old")
                for time in (MARCH, APRIL, None)
                for item in (A, A, "c")
            ],
        )
    )
    return store


def test_readings_are_shuffled_once_without_read_order_column(
    spark, store, monkeypatch
):
    shuffles = []
    monkeypatch.setattr(
        store, "_write", lambda df: shuffles.extend(get_shuffled_columns(df))
    )
    load_files(
        make_files_df(spark, a=["2025/3/1 0:0:0,1,2,"]), store, created_at=TIMESTAMP
    )
    reading_columns, line_columns = shuffles
    assert "item" in reading_columns and "read_order" not in reading_columns
    assert "cells" in line_columns and not {"item", "items"} & set(line_columns)


@pytest.mark.parametrize("case", ["gathered", "a crowded time", "too many layouts"])
def test_null_times_duplicates_and_short_lines_merge_identically_across_strategies(
    spark, store, monkeypatch, configure, case
):
    if case == "a crowded time":
        monkeypatch.setattr(intake, "CROWDED_CELLS", 10)
        monkeypatch.setattr(intake, "BY_LINE_SHARE", 0)
    elif case == "too many layouts":
        configure({BROADCAST_LIMIT_SETTING: "0"})
    # The line with an invalid timestamp is synthetic.
    first_file_lines = [
        "2025/3/1 0:0:0,,1,",
        "2025/03/01 00:00:00,2,2,",
        ",3,3,",
        "soon,4,4,",
    ]
    second_file_lines = ["2025/3/1 0:0:0,5,5,", ",6,6,", "2025/4/1 0:0:0,7"]
    load_files(
        make_files_df(spark, a=first_file_lines, b=second_file_lines),
        store,
        LoadSettings(on_fault="skip"),
        TIMESTAMP,
    )
    upserted_rows = [
        (MARCH, A, None),
        (MARCH, B, "1"),
        (None, A, "3"),
        (None, B, "3"),
        (APRIL, A, "7"),
        (APRIL, B, None),
    ]
    assert_same_rows(
        read_stored_readings(store),
        upserted_rows + [(time, "c", "old") for time in (MARCH, APRIL, None)],
    )


def test_repartitioning_scales_with_cell_count_and_excludes_skewed_months(
    spark, monkeypatch
):
    monkeypatch.setattr(intake, "CROWDED_CELLS", 64)
    files_df = make_files_df(
        spark,
        a=[f"2025/3/1 0:0:{n},1,2," for n in range(48)],
        b=["2025/4/1 0:0:0,1,2,"] * 17,
    )
    routes = intake.StagedExports(files_df, LoadSettings()).routes([(2025, 3)])
    assert routes.gathering == ({(2025, 3)}, 3, 2)


def test_stored_read_order_breaks_created_at_ties(spark, tmp_path):
    store = ReadingStore(
        spark, tmp_path, extra_columns=[f"read_order {READ_ORDER_TYPE}"]
    )
    for name in "ab":
        load_files(
            make_files_df(spark, **{name: [f"2025/3/1 0:0:0,{name},,"]}),
            store,
            created_at=TIMESTAMP,
        )
    assert_same_rows(read_stored_readings(store), [(MARCH, A, "a"), (MARCH, B, None)])


def test_custom_ranking_applies_to_stored_rows(spark, store):
    staged_exports = intake.StagedExports(
        make_files_df(spark, b=["2025/3/1 0:0:0,new,,"]), LoadSettings()
    )
    upsert_lines(
        staged_exports.lines(),
        staged_exports,
        store,
        TIMESTAMP,
        ranks=[F.asc("source_file")],
    )
    assert read_stored_readings(store).filter("reading_value = 'new'").isEmpty()


@pytest.mark.parametrize("task_bytes", ["4000000", "500"])
def test_store_comparison_shuffles_flat_rows(spark, store, configure, task_bytes):
    configure({TASK_BYTES_SETTING: task_bytes})
    new_rows = [
        (MARCH, A, None),
        (MARCH, "c", "old", "b.csv"),
        (MARCH, None, "1"),
        (None, A, "old"),
        (None, A, "x"),
    ]
    comparison_df = compare_stores(store.read(), make_readings_df(spark, new_rows))
    assert get_shuffled_columns(comparison_df)[1:] == [
        ["reading_time", "item", "reading_value", "source_file", "is_new"]
    ]
    assert_same_rows(
        comparison_df,
        [(2025, 3, 2, 3, 1, 1), (2025, 4, 2, 0, 0, 0), (None, None, 2, 1, 1, 0)],
    )
    assert compare_stores(store.read([]), store.read([])).isEmpty()

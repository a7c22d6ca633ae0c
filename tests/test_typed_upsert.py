"""Tests for upserting strings into a double-typed store: avoiding redundant work and rejecting non-numeric rows."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gaugelake import ReadingStore
from gaugelake.sources.side_table import SideTable
from gaugelake.workspace import ScratchFolder
from tests.support.rows import (
    assert_same_rows,
    make_df,
    get_executed_plan,
    make_readings_df,
)

MARCH = datetime(2025, 3, 1)
NUMERIC_ROWS = [(MARCH, "a", "1.5"), (MARCH, "b", None), (None, "a", "-2")]
TEXT_ROWS = [(MARCH, "c", "10F"), (None, "c", "")]


@pytest.fixture
def store(spark, tmp_path):
    return ReadingStore(spark, tmp_path / "store", "double")


def count_scanned_rows(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_side_table_write_scans_only_rejected_rows(spark, store, monkeypatch):
    scanned_row_counts = []
    monkeypatch.setattr(
        SideTable,
        "add",
        lambda _, df, __: scanned_row_counts.append(count_scanned_rows(df)),
    )
    store.upsert(make_readings_df(spark, NUMERIC_ROWS + TEXT_ROWS))
    assert scanned_row_counts == [len(TEXT_ROWS)]


def test_merge_does_not_recast_values(spark, store, monkeypatch):
    plans = []
    monkeypatch.setattr(store, "_write", lambda df: plans.append(get_executed_plan(df)))
    store.upsert(make_readings_df(spark, NUMERIC_ROWS + TEXT_ROWS))
    assert "RLIKE" not in plans[0]


@pytest.mark.parametrize(
    ("numbers", "texts"),
    [(NUMERIC_ROWS, TEXT_ROWS), (NUMERIC_ROWS, []), ([], TEXT_ROWS), ([], [])],
)
def test_duplicate_keys_are_stored_or_rejected_once(
    spark, store, tmp_path, numbers, texts
):
    store.upsert(
        make_readings_df(spark, 2 * (numbers + texts)),
        misfits=SideTable(tmp_path / "misfits"),
    )
    columns = "reading_time", "item", "reading_value"
    assert_same_rows(
        store.read().select(*columns),
        [(*key, value and float(value)) for *key, value in numbers],
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "misfits")).select(*columns), texts
    )


def test_split_keeps_rows_with_null_condition(spark):
    with ScratchFolder(spark) as scratch:
        matched_df, unmatched_df = scratch.split(
            make_df(spark, [(1,), (2,), (None,)], "n int"), F.col("n") > 1
        )
        assert_same_rows(matched_df, [(2,)])
        assert_same_rows(unmatched_df, [(1,), (None,)])

"""Tests for the store maintenance job. A tiny task size makes a small store use the large-store code path."""

from datetime import datetime

import pytest

from gaugelake import ReadingStore
from gaugelake.operators import merge
from gaugelake.operators.sizing import TASK_BYTES_SETTING
from gaugelake.plans.export import export_wide
from gaugelake.plans.maintenance import run_maintenance
from gaugelake.workspace import ScratchFolder
from tests.support.rows import assert_same_rows, make_readings_df, get_shuffled_columns

JANUARY, FEBRUARY, MARCH = (datetime(2025, month, 10) for month in (1, 2, 3))
RETAINED_ROWS = [
    (MARCH, "a", "2"),
    (MARCH, "b", None),
    (MARCH.replace(hour=1), "b", "1,5"),
    (None, "a", "4"),
]
DUPLICATE_ROWS = [(MARCH, "a", "2"), (MARCH, "a", None), (None, "a", "3")]
EXPIRED_ROWS = [(JANUARY, "a", "1")]


@pytest.fixture
def store(spark, tmp_path, configure):
    configure({TASK_BYTES_SETTING: "500"})
    store = ReadingStore(spark, tmp_path / "store")
    store.create(make_readings_df(spark, RETAINED_ROWS + DUPLICATE_ROWS + EXPIRED_ROWS))
    return store


def read_exported_lines(folder):
    return [path.read_text().splitlines() for path in folder.glob("*.csv")]


def test_compacted_store_is_exported_without_hot_key_scan(
    spark, store, tmp_path, monkeypatch
):
    hot_key_calls = []
    archive = ReadingStore(spark, tmp_path / "archive")
    monkeypatch.setattr(merge, "hot_keys", lambda *args: hot_key_calls.append(args))
    run_maintenance(store, archive, FEBRUARY, tmp_path / "wide")
    for table, expected in ((store, RETAINED_ROWS), (archive, EXPIRED_ROWS)):
        assert_same_rows(
            table.read().select("reading_time", "item", "reading_value"), expected
        )
    expected_body = ["2025/03/10 00:00:00,2,,", '2025/03/10 01:00:00,,"1,5",']
    assert read_exported_lines(tmp_path / "wide") == [
        [",a,b", ",,", ",,", *expected_body]
    ]
    assert hot_key_calls == []


def test_deduplication_and_hourly_grouping_share_one_shuffle(
    store, tmp_path, monkeypatch
):
    shuffles_per_write = []
    original_table = ScratchFolder.table

    def record_shuffles(scratch, df, **kwargs):
        shuffles_per_write.append(get_shuffled_columns(df))
        return original_table(scratch, df, **kwargs)

    monkeypatch.setattr(ScratchFolder, "table", record_shuffles)
    export_wide(store.read(), tmp_path / "wide")
    assert len(shuffles_per_write[0]) == 1


def test_empty_store_exports_nothing(spark, tmp_path):
    store, archive = (
        ReadingStore(spark, tmp_path / name) for name in ("store", "archive")
    )
    run_maintenance(store, archive, FEBRUARY, tmp_path / "wide")
    assert read_exported_lines(tmp_path / "wide") == []

"""Tests for each step of loading a folder. The corrupt files are synthetic."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from gaugelake import LoadRefused, LoadSettings, ReadingStore, load_folder, read_batch
from gaugelake.cli import main
from gaugelake.settings import SKIP_FAULTS
from tests.support.handmade import (
    ITEMS,
    make_archive,
    make_archive_with_corrupt_member,
    make_export,
    write_folder,
)
from tests.support.rows import assert_same_rows, collect_rows

SINGLE_ITEM_HEADER = [",1", ",a", ",u"]
EARLY = "2025-01-01T00:00:00.000000"
LATE = "2025-02-01T00:00:00.000000"


def make_single_reading_export(value, time="2025/03/22 13:00:01"):
    return make_export(f"{time},{value},", header=SINGLE_ITEM_HEADER)


@pytest.fixture
def store(spark, tmp_path):
    return ReadingStore(spark, tmp_path / "store")


@pytest.fixture
def load(spark, store, tmp_path_factory):
    def run_load(files, *args, **kwargs):
        folder = write_folder(tmp_path_factory.mktemp("input"), files)
        return load_folder(spark, folder, store.folder, *args, **kwargs)

    return run_load


def values(store):
    return [
        row[2] for row in collect_rows(store.read().orderBy("reading_time", "item"))
    ]


def test_store_has_seven_columns_and_is_partitioned_by_year_and_month(load, tmp_path):
    load({"a_USER.csv": make_single_reading_export("1.50")}, created_at=EARLY)
    assert [path.parent for path in tmp_path.rglob("*.parquet")] == [
        tmp_path / "store/year=2025/month=3"
    ]
    assert list(pq.read_table(tmp_path / "store").to_pylist()[0].items()) == [
        ("Time", datetime(2025, 3, 22, 13, 0, 1)),
        ("Item", "1<|>a<|>u"),
        ("Value", "1.50"),
        ("source_file", "a_USER.csv"),
        ("created_at", EARLY),
        ("year", 2025),
        ("month", 3),
    ]


@pytest.mark.parametrize(
    ("ending", "rule", "n_items"),
    [("", "drop", 5), (",", "drop", 6), ("", "auto", 6), (",", "auto", 6)],
)
def test_last_column_is_dropped_only_without_trailing_comma(
    spark, tmp_path, ending, rule, n_items
):
    body = [
        f"2025/03/22 13:00:{second},0.1,0.2,,0.3,,0.4{ending}" for second in range(20)
    ]
    folder = write_folder(tmp_path, {"a_USER.csv": make_export(*body)})
    batch = collect_rows(read_batch(spark, folder, LoadSettings(last_column=rule)))
    assert {row[1] for row in batch} == set(ITEMS[:n_items])
    assert (len(batch), sum(row[2] is None for row in batch)) == (20 * n_items, 40)


@pytest.mark.parametrize(
    ("keep", "winner"), [("first", "loose"), ("last", "second member")]
)
def test_standalone_files_are_read_before_archives(load, store, keep, winner):
    archive = make_archive(
        ("z_USER.csv", make_single_reading_export("first member")),
        ("a_USER.csv", make_single_reading_export("second member")),
    )
    load(
        {"z_USER.csv": make_single_reading_export("loose"), "a.zip": archive},
        LoadSettings(keep=keep),
    )
    assert values(store) == [winner]


def test_stored_files_are_sorted_after_initial_and_incremental_loads(load, tmp_path):
    for minute in (1, 0):
        load(
            {
                "a_USER.csv": make_export(
                    *(
                        f"2025/03/22 13:{minute}:{second * 7 % 60},1,2,,3,,4,"
                        for second in range(60)
                    )
                )
            }
        )
        for path in tmp_path.rglob("*.parquet"):
            keys = [row[:2] for row in collect_rows(pq.ParquetFile(path).read())]
            assert keys == sorted(keys)


def test_upsert_keeps_latest_created_at_even_when_value_is_null(load, store):
    load({"a_USER.csv": make_single_reading_export("1")}, created_at=LATE)
    load({"a_USER.csv": make_single_reading_export("2")}, created_at=EARLY)
    assert values(store) == ["1"]
    load({"a_USER.csv": make_single_reading_export("")}, created_at=LATE)
    assert values(store) == [None]
    load({"a_USER.csv": make_single_reading_export("3")})
    assert values(store) == ["3"]


def test_reload_with_same_created_at_is_idempotent(load, store):
    files = {
        "a_USER.csv": make_single_reading_export("1"),
        "b_USER.csv": make_single_reading_export("2"),
        "c_USER.csv": make_single_reading_export("no time", time=""),
    }
    load(files, created_at=EARLY)
    initial_rows = collect_rows(store.read())
    load(files, created_at=EARLY)
    assert len(initial_rows) == 2
    assert_same_rows(store.read(), initial_rows)


@pytest.mark.parametrize(
    ("name", "content", "cause"),
    [
        (
            "card.zip",
            make_archive_with_corrupt_member(),
            r"corrupt_archive: 1 \(first in card.zip\)",
        ),
        (
            "b_USER.csv",
            make_single_reading_export('"cut'),
            r"open_quote: 1 \(first in b_USER.csv, line 4\)",
        ),
        (
            "b_USER.csv",
            make_single_reading_export("1") + b"2025/03/22 13:00:02,1,2,3",
            "too_wide",
        ),
        (
            "b.zip",
            make_archive(
                ("USER.csv", make_single_reading_export("1", "2025/02/30 00:00:00"))
            ),
            "bad_time.*b.zip, member 1, line 4",
        ),
    ],
    ids=["corrupt_archive", "open_quote", "too_wide", "bad_time"],
)
def test_malformed_input_aborts_load_before_any_write(
    load, store, name, content, cause
):
    with pytest.raises(LoadRefused, match=cause):
        load({"a_USER.csv": make_single_reading_export("2"), name: content})
    assert not store.folder.exists()


def test_undecodable_export_is_reported_and_skipped(load, store):
    report = load(
        {
            "a_USER.csv": make_single_reading_export("1"),
            "empty_USER.csv": b"",
            "bad_USER.csv": b"\x81\x20",
        }
    )
    assert (report.n_exports, report.n_sound_lines, values(store)) == (2, 1, ["1"])
    assert collect_rows(report.quarantined) == [
        ("bad_USER.csv", 0, 0, "undecodable", None)
    ]


def test_each_run_appends_skipped_records_to_quarantine(spark, load, store, tmp_path):
    load(
        {"a_USER.csv": make_single_reading_export("1") + b"soon,2,"},
        SKIP_FAULTS,
        quarantine_dir=tmp_path / "faults",
    )
    load({"card.zip": b"junk"}, SKIP_FAULTS, quarantine_dir=tmp_path / "faults")
    assert values(store) == ["1"]
    expected = [
        ("a_USER.csv", 0, 5, "bad_time", "soon,2,"),
        ("card.zip", 0, 0, "corrupt_archive", None),
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "faults")).drop("run"), expected)


def test_encodings_are_configurable(load, store):
    load(
        {"a_USER.csv": make_single_reading_export("é").decode().encode("latin-1")},
        LoadSettings(encodings=("utf8", "latin-1")),
    )
    assert values(store) == ["é"]


def test_typed_store_accepts_numbers_and_skips_non_numeric_values(
    spark, load, store, tmp_path
):
    non_numeric = ["ON", "10F", "3D", "NaN", "inf", " 12.5", "１２"]
    initial_lines = [
        f"2025/1/1 0:0:{second},{second}.50," for second in range(len(non_numeric) + 2)
    ]
    load({"a_USER.csv": make_export(*initial_lines)}, value_type="double")
    update_lines = [
        f"2025/1/1 0:0:{second},{text},"
        for second, text in enumerate([*non_numeric, "-1e3", ""])
    ]
    load(
        {"a_USER.csv": make_export(*update_lines, "2025/1/1 0:0:0,99,")},
        misfits_dir=tmp_path / "misfits",
    )
    stored_df = ReadingStore(spark, store.folder).read().orderBy("reading_time")
    assert [row.reading_value for row in stored_df.collect()] == [
        *(n + 0.5 for n in range(len(non_numeric))),
        -1000,
        None,
    ]
    assert sorted(
        row.reading_value
        for row in spark.read.parquet(str(tmp_path / "misfits")).collect()
    ) == sorted(non_numeric)
    with pytest.raises(ValueError, match="holds double values"):
        load({}, value_type="string")


def test_empty_folder_loads_nothing_and_missing_folder_raises(
    spark, load, store, tmp_path
):
    assert load({}).n_exports == 0
    assert values(store) == []
    with pytest.raises(FileNotFoundError):
        load_folder(spark, tmp_path / "missing", store.folder)


@pytest.mark.parametrize(
    "options",
    [
        {"name_patterns": "USER"},
        {"encodings": ()},
        {"encodings": ("utf-16",)},
        {"keep": "new"},
    ],
)
def test_invalid_settings_are_rejected(options):
    with pytest.raises(ValueError):
        LoadSettings(**options)


def test_cli_runs_full_store_lifecycle(spark, store, tmp_path, capsys):
    files = {
        "a_Cond.csv": make_single_reading_export("1"),
        "b_Cond.csv": make_single_reading_export("2", "2020/01/01 00:00:00"),
        "c_USER.csv": make_single_reading_export("3", "soon"),
    }
    input_dir = write_folder(tmp_path / "input", files)
    store_dir = str(store.folder)
    assert main(["load", input_dir, store_dir]) == 1
    assert "bad_time" in capsys.readouterr().err

    assert (
        main(
            [
                "load",
                input_dir,
                store_dir,
                "--patterns",
                "Cond",
                "USER",
                "--on-fault",
                "skip",
            ]
        )
        == 0
    )
    assert main(["compact", store_dir]) == 0
    assert (
        main(["expire", store_dir, str(tmp_path / "archive"), "--before", "2021-01-01"])
        == 0
    )
    assert main(["export", store_dir, str(tmp_path / "wide")]) == 0
    assert values(ReadingStore(spark, tmp_path / "archive")) == ["2"]
    assert [path.read_bytes() for path in (tmp_path / "wide").iterdir()] == [
        make_single_reading_export("1")
    ]

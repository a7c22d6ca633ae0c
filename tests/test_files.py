"""Tests for listing files, reading them in splits, and writing them."""

import hashlib
import io
import re
from dataclasses import replace
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugelake import read_batch
from gaugelake.operators.lookup import BROADCAST_LIMIT_SETTING
from gaugelake.operators.reshape import explode_body_lines, parse_blocks, unpivot
from gaugelake.plans.export import export_wide, transcode
from gaugelake.reports.exports import infer_column_types
from gaugelake.reports.folder import build_archive_inventory
from gaugelake.settings import EVERY_EXPORT
from gaugelake.sources import decoding
from gaugelake.sources.archives import unpack_part
from gaugelake.sources.exports import scan_exports
from gaugelake.sources.files import list_files
from gaugelake.sources.location import Location
from gaugelake.sources.raw import entries, open_file, write_file
from gaugelake.sources.side_table import SideTable
from gaugelake.sources.snapshot import Snapshot, restore_folder
from tests.support import plain
from tests.support.handmade import ITEMS, make_archive, make_export, write_folder
from tests.support.rows import (
    assert_same_rows,
    make_readings_df,
    collect_rows,
    get_shuffled_columns,
    read_table_rows,
)


@given(st.text("ab\r\n", max_size=40).map(str.encode), st.integers(1, 9))
def test_splits_of_any_size_read_each_line_exactly_once(data, split_size):
    spans = [(start, start + split_size) for start in range(0, len(data), split_size)]
    blocks = [
        block
        for span in spans
        for block in decoding.iter_line_blocks(io.BytesIO(data), span)
    ]
    assert b"".join(blocks) == data
    assert all(block.endswith(b"\n") for block in blocks[:-1])


@pytest.mark.parametrize(
    "compression", [0, 8, 12, 14], ids=["stored", "deflate", "bzip2", "lzma"]
)
def test_corrupt_archive_does_not_fail_task(tmp_path, compression):
    valid_zip = make_archive(
        ("a.csv", make_export("2025/01/01 00:00:00,1")),
        ("記録.csv", b""),
        compression=compression,
    )
    corrupt_zips = [
        valid_zip[:n] + bytes([byte]) + valid_zip[n + 1 :]
        for n in range(len(valid_zip))
        for byte in (0, 1, 255)
    ]
    for data in corrupt_zips + [valid_zip[:n] for n in range(len(valid_zip))]:
        (tmp_path / "card.zip").write_bytes(data)
        full_range = {"start": 0, "end": len(data)}
        with open_file(Location(f"file:{tmp_path}/card.zip")) as stream:
            assert unpack_part(stream, full_range) == unpack_part(
                io.BytesIO(data), full_range
            )


@pytest.mark.parametrize("part_bytes", [2, 97])
def test_split_size_does_not_affect_exports_or_lines(
    spark, handmade_site, monkeypatch, part_bytes
):
    monkeypatch.setattr(decoding, "BLOCK_BYTES", 40)
    inbox = read_table_rows(handmade_site, "inbox_files")
    files_df = list_files(
        spark, restore_folder(Snapshot(spark, handmade_site).inbox()), recursive=True
    )
    blocks_df = scan_exports(files_df, EVERY_EXPORT, part_bytes=part_bytes).checkpoint()

    exports = plain.select_all_exports(inbox)
    expected_exports = [(*e.place, e.encoding) for e in exports] + [
        (path, 0, None) for path in plain.find_corrupt_archives(inbox)
    ]
    assert_same_rows(
        blocks_df.filter("first_line_no = 1").select(
            "file_path", "member_no", "encoding"
        ),
        expected_exports,
    )
    expected_lines = [
        (*e.place, line.number, line.text, e.lines[:3])
        for e in exports
        for line in e.body
    ]
    assert_same_rows(
        explode_body_lines(blocks_df).select(
            "file_path", "member_no", "line_no", "line_text", "head"
        ),
        expected_lines,
    )


def test_large_export_is_split_across_tasks(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    folder = write_folder(
        tmp_path, {"long.csv": make_export(*["2025/01/01 00:00:00,1,2,"] * 20_000)}
    )
    lines_df = explode_body_lines(
        scan_exports(list_files(spark, folder), EVERY_EXPORT, part_bytes=5000)
    )
    partition_sizes = [
        count
        for _, count in collect_rows(lines_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 5000


def test_reads_export_with_thousands_of_columns(spark, tmp_path):
    header = ["".join(f",{prefix}{n % 2500}" for n in range(3000)) for prefix in "abc"]
    wide_export = plain.Export(
        "a_USER.csv",
        0,
        "",
        None,
        make_export("2025/01/01 00:00:00" + ",1" * 3005, header=header),
    )
    types_df = infer_column_types(
        list_files(spark, write_folder(tmp_path, {wide_export.path: wide_export.data}))
    )
    assert_same_rows(
        types_df.select("column_no", "item"),
        [cell[1:3] for cell in wide_export.cells()],
    )


def test_headers_are_attached_to_lines_without_join(spark, tmp_path):
    files_df = list_files(
        spark, write_folder(tmp_path, {f"{n}.csv": make_export() for n in range(30)})
    )
    plan = (
        unpivot(parse_blocks(scan_exports(files_df, EVERY_EXPORT)))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Join" not in plan and plan.count("MapInArrow") == 1


def test_sorted_batch_shuffles_once_before_unpivot(spark, tmp_path):
    batch_df = read_batch(
        spark,
        write_folder(tmp_path, {"a_USER.csv": make_export("2025/01/01 00:00:00,1,2,")}),
    )
    post_shuffle, pre_shuffle = re.split(
        r"\bExchange", batch_df._jdf.queryExecution().executedPlan().toString()
    )
    assert "posexplode" in post_shuffle and "Window" not in pre_shuffle
    (shuffled_columns,) = get_shuffled_columns(batch_df)
    assert "cells" in shuffled_columns and "items" not in shuffled_columns


def test_batch_is_unchanged_when_headers_exceed_broadcast_limit(
    spark, tmp_path, configure
):
    configure({BROADCAST_LIMIT_SETTING: "0"})
    batch_df = read_batch(
        spark,
        write_folder(tmp_path, {"a_USER.csv": make_export("2025/01/01 00:00:00,1,2,")}),
    )
    assert_same_rows(batch_df.select("item", "reading_value"), list(zip(ITEMS, "12")))


@pytest.mark.parametrize("page_size", [2, 3, 100])
def test_paginated_recursive_listing_returns_each_file_once(
    spark, tmp_path, monkeypatch, page_size
):
    monkeypatch.setattr("gaugelake.sources.files.ENTRIES_PER_PAGE", page_size)
    files = {
        name: b"x" * size
        for size, name in enumerate(
            ["_a", ".b.crc", "c: 記録%20+", "d/e", "d/f/g", "d/h/g"]
        )
    }
    folder = write_folder(tmp_path, files)
    (tmp_path / "dangling").symlink_to("nowhere")
    listing_df = list_files(spark, folder, recursive=True)
    assert_same_rows(
        listing_df.select("file_path", "size"),
        [(name, len(data)) for name, data in files.items()],
    )


def test_listing_is_consistent_across_file_systems(spark, tmp_path, monkeypatch):
    def normalize_listing(listing):
        return {
            (name, None if is_folder else (micros // 1000, size))
            for name, micros, size, is_folder in listing
        }

    folder = Location.of(
        write_folder(tmp_path, {"_a.csv": b"", "b c.zip": b"12", "d/e.csv": b"1"})
    )
    mounted_listing = normalize_listing(entries(folder))
    monkeypatch.setattr(Location, "is_mounted", False)
    assert len(mounted_listing) == 3 and mounted_listing == normalize_listing(
        entries(folder)
    ) == normalize_listing(folder.entries())


def test_interrupted_write_leaves_no_file_at_target_path(tmp_path):
    def yield_chunk_then_fail():
        yield b"first half"
        raise ConnectionError

    with pytest.raises(ConnectionError):
        write_file(Location(f"file:{tmp_path}/a.csv"), yield_chunk_then_fail())
    assert not list(tmp_path.glob("*.csv"))


def test_corrupt_archives_are_quarantined(spark, handmade_site, tmp_path):
    build_archive_inventory(Snapshot(spark, handmade_site).inbox(), SideTable(tmp_path))
    expected = [("old/checksum.zip",), ("old/junk.zip",), ("old/nothing.zip",)]
    assert_same_rows(spark.read.parquet(str(tmp_path)).drop("run"), expected)


@pytest.mark.parametrize("path", ["../up", "/root", "a//b", "a/.", ""])
def test_location_rejects_unsafe_child_paths(path):
    with pytest.raises(ValueError):
        Location("file:/data") / path


def test_transcode_writes_one_file_per_retained_export(
    spark, site, tmp_path, monkeypatch
):
    monkeypatch.setattr(decoding, "BLOCK_BYTES", 100)
    exports_df = transcode(Snapshot(spark, site).inbox(), tmp_path)
    written_hashes = [
        (hashlib.sha256(path.read_bytes()).hexdigest(),) for path in tmp_path.iterdir()
    ]
    assert_same_rows(exports_df.filter("is_kept").select("sha256"), written_hashes)


def test_wide_files_contain_returned_lines_in_order(spark, site, tmp_path):
    expected_contents = {}
    for source_file, created_at, _, line in sorted(
        collect_rows(export_wide(Snapshot(spark, site).stored(), tmp_path))
    ):
        expected_contents[source_file, created_at] = (
            expected_contents.get((source_file, created_at), "") + line + "\n"
        )
    assert sorted(path.read_bytes().decode() for path in tmp_path.iterdir()) == sorted(
        expected_contents.values()
    )


def test_wide_export_round_trips_readings(spark, tmp_path):
    values = ["1.50", None, 'valve "B", lid', '"', " ", "運転"]
    times = [
        datetime(2025, 1, 1 + n // 1440, n // 60 % 24, n % 60) for n in range(3000)
    ]
    rows = [
        (time, item, values[(n + k) % 6])
        for n, time in enumerate(times)
        for k, item in enumerate(ITEMS)
    ]
    export_wide(make_readings_df(spark, rows), tmp_path)
    batch_df = read_batch(spark, tmp_path, replace(EVERY_EXPORT, on_fault="refuse"))
    assert_same_rows(batch_df.select("reading_time", "item", "reading_value"), rows)

"""Compare each file-based job with a reference implementation that processes one file at a time."""

import hashlib
import re
from collections import Counter, defaultdict
from datetime import datetime
from itertools import pairwise

import pytest

from gaugelake import LoadSettings
from gaugelake.plans import intake
from gaugelake.queries import inputs, loads, streams
from gaugelake.sources.snapshot import Snapshot
from tests.support import plain
from tests.support.rows import (
    assert_same_rows,
    with_query_result,
    collect_rows,
    read_table_rows,
)


@pytest.fixture
def inbox(site):
    return read_table_rows(site, "inbox_files")


@pytest.fixture
def deliveries(site):
    return read_table_rows(site, "delivery_files")


@pytest.fixture
def long_exports(site):
    return plain.exports_from_lines(read_table_rows(site, "export_lines"))


@pytest.fixture
def current(site):
    return plain.get_current_rows(read_table_rows(site, "stored_readings"))


def delivery_of(path):
    return path.rpartition("/")[0]


def sort_readings(readings):
    return sorted(
        readings, key=lambda row: (row[0] is not None, row[0] or datetime.min, row[1])
    )


def group_by(records, key):
    groups = defaultdict(list)
    for record in records:
        groups[key(record)].append(record)
    return groups


@with_query_result(loads.incremental_load)
def test_incremental_load(result, inbox, current):
    assert_same_rows(result, plain.load_exports(plain.select_exports(inbox), current))


def test_load_with_line_and_cell_routes_matches_reference(
    spark, handmade_site, monkeypatch
):
    monkeypatch.setattr(intake, "CROWDED_CELLS", 30)
    monkeypatch.setattr(intake, "BY_LINE_SHARE", 0)
    routes = intake.StagedExports(
        Snapshot(spark, handmade_site).inbox(), LoadSettings()
    ).routes([(2024, 12)])
    assert routes.by_line == {(1, 1), (2025, 5), (2025, 6), (2031, 6), (9999, 12)}
    assert routes.by_cell == {(None, None), (2024, 12), (2025, 3), (2038, 2)}

    exports = plain.select_exports(read_table_rows(handmade_site, "inbox_files"))
    expected = plain.load_exports(
        exports,
        plain.get_current_rows(read_table_rows(handmade_site, "stored_readings")),
    )
    assert_same_rows(loads.incremental_load(spark, handmade_site), expected)
    batch = plain.load_exports(
        plain.select_exports(
            read_table_rows(handmade_site, "inbox_files"), ["Cond", "USER"]
        )
    )
    assert collect_rows(loads.folder_to_batch(spark, handmade_site)) == sort_readings(
        batch
    )


@with_query_result(loads.first_load)
def test_first_load(result, inbox):
    assert_same_rows(result, plain.load_exports(plain.select_exports(inbox)))


@with_query_result(loads.lossless_load)
def test_lossless_load(result, inbox):
    assert_same_rows(
        result, plain.load_exports(plain.select_exports(inbox), lossless=True)
    )


@with_query_result(loads.large_exports_load)
def test_large_exports_load(result, long_exports):
    assert_same_rows(result, plain.load_exports(long_exports))


@with_query_result(loads.tolerant_load)
def test_tolerant_load(result, deliveries, current):
    expected = plain.load_exports(
        plain.select_exports(deliveries, recursive=True), current
    )
    assert_same_rows(result, expected)


@with_query_result(loads.folder_to_batch)
def test_folder_to_batch_is_sorted(result, inbox):
    assert collect_rows(result) == sort_readings(
        plain.load_exports(plain.select_exports(inbox, ["Cond", "USER"]))
    )


@with_query_result(loads.monthly_item_counts)
def test_monthly_item_counts(result, inbox):
    groups = group_by(
        plain.load_exports(plain.select_exports(inbox)), lambda row: (*row[5:], row[1])
    )
    expected = [
        (*key, len(rows), sum(row[2] is not None for row in rows))
        for key, rows in groups.items()
    ]
    assert_same_rows(result, expected)


@with_query_result(loads.rerun_grown_folder)
def test_rerun_grown_folder(result, inbox):
    exports = plain.select_exports(inbox)
    initial_rows = {
        row[:2]: row
        for row in plain.load_exports(
            [e for e in exports if e.modified_at < datetime(2025, 5, 1)]
        )
    }
    expected = []
    for month, rows in group_by(
        plain.load_exports(exports), lambda row: row[5:]
    ).items():
        pairs = [
            (initial_rows[row[:2]], row) for row in rows if row[:2] in initial_rows
        ]
        expected.append(
            (
                *month,
                len(pairs),
                len(rows),
                *(sum(old[n] != new[n] for old, new in pairs) for n in (2, 3)),
            )
        )
    assert_same_rows(result, expected)


@with_query_result(loads.load_deliveries_in_turn)
def test_load_deliveries_in_turn(result, deliveries):
    exports = plain.select_exports(deliveries, recursive=True)
    faulty_paths = [
        export.path for export in exports if len(export.sound) < len(export.body)
    ]
    rejected_deliveries = set(
        map(delivery_of, plain.find_corrupt_archives(deliveries) + faulty_paths)
    )
    accepted_exports = [
        export
        for export in exports
        if delivery_of(export.path) not in rejected_deliveries
    ]
    expected = plain.load_in_batches(
        accepted_exports,
        lambda export: delivery_of(export.path),
        lambda _: plain.LOAD_TIMESTAMP,
    )
    assert_same_rows(result, expected)


@with_query_result(loads.backfill_by_arrival)
def test_backfill_by_arrival(result, inbox):
    expected = plain.load_in_batches(
        plain.select_exports(inbox),
        lambda e: e.modified_at.date(),
        "{}T23:59:59.000000".format,
    )
    assert_same_rows(result, expected)


@with_query_result(streams.stream_folder_load)
def test_stream_folder_load(result, inbox):
    expected = plain.load_in_batches(
        plain.select_exports(inbox),
        lambda e: e.modified_at,
        "{:%Y-%m-%dT%H:%M:%S.%f}".format,
    )
    assert_same_rows(result, expected)


@with_query_result(loads.exports_to_long)
def test_exports_to_long(result, inbox):
    expected = [
        (line.cells[0], item, value, export.base_name, plain.LOAD_TIMESTAMP)
        for export in plain.select_all_exports(inbox)
        for line, _, item, value in export.cells()
        if export.member_no == 0
    ]
    assert_same_rows(result, expected)


@with_query_result(loads.zipped_exports_to_long)
def test_zipped_exports_to_long(result, inbox):
    expected = [
        (
            *export.place,
            line.number,
            column_no,
            line.time,
            item,
            value,
            export.base_name,
        )
        for export in plain.select_exports(inbox)
        for line, column_no, item, value in export.cells()
        if export.member_no > 0
    ]
    assert_same_rows(result, expected)


@with_query_result(streams.stream_lines_to_long)
def test_stream_lines_to_long(result, site, long_exports):
    n_header_lines = Counter(
        path
        for path, line_no, _ in read_table_rows(site, "export_lines")
        if line_no <= 3
    )
    expected = [
        (
            export.path,
            line.number,
            column_no,
            line.time,
            export.item(column_no),
            line.cell(column_no),
        )
        for export in long_exports
        for line in export.body
        for column_no in range(2, len(export.header) + 2)
        if n_header_lines[export.path] == 3
        and line.fault != "open_quote"
        and (line.time or not line.cells[0])
    ]
    assert_same_rows(result, expected)


@with_query_result(inputs.archive_inventory)
def test_archive_inventory(result, inbox):
    archives = group_by(
        [export for export in plain.select_all_exports(inbox) if export.member_no],
        lambda export: export.path,
    )
    expected = [
        (
            *member.place,
            member.name,
            len(member.data),
            hashlib.sha256(member.data).hexdigest(),
            len(members),
        )
        for members in archives.values()
        for member in members
    ]
    assert_same_rows(result, expected)


@with_query_result(inputs.load_manifest)
def test_load_manifest(result, inbox):
    load_order = {
        export.place: n for n, export in enumerate(plain.select_exports(inbox), start=1)
    }

    def classify_entry(path, member_no, name):
        if (path, member_no) in load_order:
            return "load", load_order[path, member_no]
        return "name" if name.endswith(".csv") else "suffix", None

    expected = []
    for path, _, data in inbox:
        if "/" in path:
            expected.append((path, 0, None, "subfolder", None))
        elif path.endswith(".zip"):
            entries = plain.unzip(data)
            expected.append(
                (path, 0, None, "corrupt" if entries is None else "archive", None)
            )
            expected += [
                (path, n, name, *classify_entry(path, n, name))
                for n, (name, _) in enumerate(entries or [], start=1)
            ]
        else:
            expected.append((path, 0, None, *classify_entry(path, 0, path)))
    assert_same_rows(result, expected)


@with_query_result(inputs.ingest_counts)
def test_ingest_counts(result, inbox):
    exports_by_archive = group_by(
        plain.select_exports(inbox, [""]),
        lambda export: export.path if export.member_no else "",
    )
    corrupt_paths = plain.find_corrupt_archives(inbox)
    expected = []
    for path in [
        "",
        *(path for path, *_ in inbox if path.endswith(".zip") and "/" not in path),
    ]:
        matched = [
            export for export in exports_by_archive[path] if "USER" in export.name
        ]
        n_loaded = sum(export.encoding is not None for export in matched)
        n_lines = sum(len(export.body) for export in matched)
        counts = (
            len(exports_by_archive[path]),
            len(matched),
            n_loaded,
            len(matched) - n_loaded,
            n_lines,
        )
        expected.append((path, path in corrupt_paths, *counts))
    assert_same_rows(result, expected)


@with_query_result(inputs.reconcile_folder_with_store)
def test_reconcile_folder_with_store(result, inbox, current):
    stored_values = {row[:2]: row[2] for row in current}
    expected = []
    for export in plain.select_exports(inbox):
        if export.encoding:
            readings = [
                ((line.time, item), value)
                for line, _, item, value in export.cells()
                if value is not None
            ]
            n_missing = sum(key not in stored_values for key, _ in readings)
            n_same = sum(stored_values.get(key) == value for key, value in readings)
            n_different = len(readings) - n_missing - n_same
            expected.append(
                (*export.place, n_missing, n_same, n_different, n_same == len(readings))
            )
    assert_same_rows(result, expected)


@with_query_result(inputs.validate_deliveries)
def test_validate_deliveries(result, deliveries):
    expected = []
    for delivery, files in group_by(
        deliveries, lambda file: delivery_of(file[0])
    ).items():
        exports, n_corrupt = plain.select_exports(files, recursive=True), len(
            plain.find_corrupt_archives(files)
        )
        n_undecodable = sum(export.encoding is None for export in exports)
        n_valid = sum(len(export.sound) for export in exports)
        n_faulty = sum(len(export.body) for export in exports) - n_valid
        counts = (len(files), n_corrupt, len(exports), n_undecodable, n_valid, n_faulty)
        expected.append((delivery, *counts, n_corrupt + n_faulty == 0))
    assert_same_rows(result, expected)


@with_query_result(inputs.fault_report)
def test_fault_report(result, deliveries):
    expected = [
        (path, 0, 0, "corrupt_archive", None)
        for path in plain.find_corrupt_archives(deliveries)
    ]
    for export in plain.select_all_exports(deliveries):
        expected += [(*export.place, 0, "undecodable", None)] * (
            export.encoding is None
        )
        expected += [
            (*export.place, line.number, line.fault, line.text)
            for line in export.body
            if line.fault
        ]
    assert_same_rows(result, expected)


@with_query_result(inputs.detect_encodings)
def test_detect_encodings(result, inbox):
    expected = [
        (
            *e.place,
            e.base_name,
            e.encoding,
            e.data.startswith(b"\xef\xbb\xbf"),
            next(iter(e.lines[1:]), None),
        )
        for e in plain.select_all_exports(inbox)
    ]
    assert_same_rows(result, expected)


@with_query_result(inputs.header_catalog)
def test_header_catalog(result, inbox):
    expected = [
        (*e.place, n, *column)
        for e in plain.select_all_exports(inbox)
        for n, column in enumerate(e.header, start=2)
    ]
    assert_same_rows(result, expected)


@with_query_result(inputs.header_layouts)
def test_header_layouts(result, inbox):
    expected = []
    layouts = group_by(
        plain.select_all_exports(inbox),
        lambda e: tuple(column[-1] for column in e.header),
    )
    for items, exports in layouts.items():
        arrival_times = [e.modified_at for e in exports]
        n_zipped = sum(e.member_no > 0 for e in exports)
        expected += [
            (
                ",".join(items),
                len(items),
                len(exports),
                n_zipped,
                min(arrival_times),
                max(arrival_times),
            )
        ] * bool(items)
    assert_same_rows(result, expected)


@with_query_result(inputs.infer_column_types)
def test_infer_column_types(result, inbox):
    type_predicates = {
        "integer": re.compile(r"-?[0-9]{1,18}").fullmatch,
        "float": plain.is_numeric,
        "boolean": re.compile("true|false", re.ASCII | re.IGNORECASE).fullmatch,
    }
    expected = []
    for export in plain.select_exports(inbox):
        columns = []
        for n in range(2, export.width):
            values = [line.cell(n) for line in export.sound if line.cell(n)]
            dtype = next(
                (
                    dtype
                    for dtype, predicate in type_predicates.items()
                    if values and all(map(predicate, values))
                ),
                "string",
            )
            columns.append((*export.place, n, export.item(n), len(values), dtype))
        dtypes = {column[-1] for column in columns}
        common_type = (
            min(dtypes)
            if len(dtypes) == 1 or dtypes == {"float", "integer"}
            else "string"
        )
        expected += [(*column, common_type) for column in columns]
    assert_same_rows(result, expected)


@with_query_result(inputs.dropped_column_audit)
def test_dropped_column_audit(result, inbox):
    expected = []
    for e in plain.select_exports(inbox):
        if e.width >= 2:
            n_dropped = sum(line.cell(e.width) is not None for line in e.sound)
            expected.append(
                (
                    *e.place,
                    e.width,
                    e.item(e.width),
                    len(e.header) + 1 >= e.width,
                    len(e.sound),
                    n_dropped,
                )
            )
    assert_same_rows(result, expected)


@with_query_result(inputs.transcode_exports)
def test_transcode_exports(result, inbox):
    exports_by_content = group_by(
        plain.select_all_exports(inbox),
        lambda export: "".join(f"{line}\n" for line in export.lines).encode(),
    )
    expected = [
        (
            *e.place,
            len(e.lines),
            len(content),
            hashlib.sha256(content).hexdigest(),
            len(copies),
            e is copies[0],
        )
        for content, copies in exports_by_content.items()
        for e in copies
        if content
    ]
    assert_same_rows(result, expected)


@with_query_result(inputs.clock_jumps)
def test_clock_jumps(result, long_exports):
    expected = []
    for export in long_exports:
        for previous, line in pairwise(line for line in export.sound if line.time):
            delta_seconds = int((line.time - previous.time).total_seconds())
            if not 0 < delta_seconds <= 86400:
                jump_type = (
                    "leap"
                    if delta_seconds > 0
                    else "backwards" if delta_seconds else "repeat"
                )
                expected.append(
                    (
                        export.path,
                        line.number,
                        line.time,
                        previous.time,
                        delta_seconds,
                        jump_type,
                    )
                )
    assert_same_rows(result, expected)

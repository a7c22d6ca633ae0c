"""Reference implementation that parses and loads exports one file at a time using the standard library."""

import csv
import io
import re
import zipfile
import zlib
from collections import Counter
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from typing import NamedTuple

LOAD_TIMESTAMP = "2025-07-01T00:00:00.000000"


def parse_time(text):
    match = re.fullmatch(
        r"(\d{4})/(\d\d?)/(\d\d?) (\d\d?):(\d\d?):(\d\d?)", text or "", re.ASCII
    )
    try:
        return match and datetime(*map(int, match.groups()))
    except ValueError:
        return None


def is_numeric(text):
    return bool(
        text
        and len(text) <= 40
        and re.fullmatch(r"[+-]?\d+(\.\d+)?([eE][+-]?\d\d?)?", text, re.ASCII)
    )


def parse_cells(line):
    """Parse a CSV line, masking bare carriage returns because ``csv`` treats them as row terminators."""
    cells = next(csv.reader([line.replace("\r", "\x01")]))
    return [cell.replace("\x01", "\r") or None for cell in cells]


def get_month(time):
    return (time.year, time.month) if time else (None, None)


class Line(NamedTuple):
    number: int
    text: str
    cells: list
    time: datetime | None
    fault: str | None

    def cell(self, column_no):
        return self.cells[column_no - 1] if column_no <= len(self.cells) else None


@dataclass
class Export:
    path: str
    member_no: int
    name: str
    modified_at: datetime | None
    data: bytes

    @property
    def place(self):
        return self.path, self.member_no

    @property
    def base_name(self):
        return self.name.rpartition("/")[2]

    @cached_property
    def encoding(self):
        for encoding in ("utf8", "shift-jis", "cp932"):
            try:
                self.data.decode(encoding)
                return encoding
            except UnicodeDecodeError:
                pass

    @cached_property
    def lines(self):
        text = (
            self.data.decode(self.encoding.replace("utf8", "utf-8-sig"))
            if self.encoding
            else ""
        )
        *terminated_lines, last_line = re.split("\r?\n", text)
        return terminated_lines + [last_line] * bool(last_line)

    @cached_property
    def header(self):
        """Return (id, name, unit, duplicate index, item) for each named column."""
        seen, columns = Counter(), []
        for fields in list(
            zip(*(line.strip().split(",") for line in (self.lines + [""] * 3)[:3]))
        )[1:]:
            item = "<|>".join(fields)
            columns.append(
                (*fields, seen[item], f"{item}_{seen[item]}" if seen[item] else item)
            )
            seen[item] += 1
        return columns

    def item(self, column_no):
        return (
            self.header[column_no - 2][-1]
            if column_no - 2 < len(self.header)
            else f"column_{column_no}"
        )

    @cached_property
    def width(self):
        return next((len(parse_cells(line)) for line in self.lines[3:] if line), 0)

    @cached_property
    def body(self):
        body = []
        for line_no, text in enumerate(self.lines, start=1):
            if line_no > 3 and text:
                cells = parse_cells(text)
                time = parse_time(cells[0])
                faults = {
                    "open_quote": text.count('"') % 2,
                    "too_wide": len(cells) > self.width,
                    "bad_time": cells[0] and not time,
                }
                body.append(
                    Line(
                        line_no,
                        text,
                        cells,
                        time,
                        next(filter(faults.get, faults), None),
                    )
                )
        return body

    @property
    def sound(self):
        return [line for line in self.body if not line.fault]

    def cells(self, lossless=False):
        """Return (line, column number, item, value) for each reading."""
        end = self.width + (lossless and self.width <= len(self.header) + 1)
        return [
            (line, n, self.item(n), line.cell(n))
            for line in self.sound
            for n in range(2, end)
        ]


def unzip(data):
    """Return (path, bytes) for each entry, with None as the bytes of non-CSV entries. Return None if the archive is corrupt."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(data))
        return [
            (e.filename, archive.read(e) if e.filename.endswith(".csv") else None)
            for e in archive.infolist()
        ]
    except (zipfile.BadZipFile, zlib.error):
        return None


def find_corrupt_archives(files):
    return [
        path for path, _, data in files if path.endswith(".zip") and unzip(data) is None
    ]


def select_exports(files, patterns=("USER",), recursive=False):
    """Return the exports matching ``patterns`` from (path, arrival time, bytes) tuples, in load order."""
    standalone, zipped = [], []
    for path, modified_at, data in sorted(files):
        if "/" in path and not recursive:
            continue
        if path.endswith(".csv"):
            standalone.append(
                Export(path, 0, path.rpartition("/")[2], modified_at, data)
            )
        if path.endswith(".zip"):
            entries = enumerate(unzip(data) or [], start=1)
            zipped += [
                Export(path, n, name, modified_at, content)
                for n, (name, content) in entries
                if content is not None
            ]
    return [
        export
        for export in standalone + zipped
        if any(pattern in export.name for pattern in patterns)
    ]


def select_all_exports(files):
    return select_exports(files, [""], recursive=True)


def exports_from_lines(lines):
    lines_by_path = {}
    for path, line_no, text in lines:
        lines_by_path.setdefault(path, {})[line_no] = text
    return [
        Export(
            path,
            0,
            path,
            None,
            "".join(
                f"{file_lines.get(n + 1, '')}\r\n" for n in range(max(file_lines))
            ).encode(),
        )
        for path, file_lines in sorted(lines_by_path.items())
    ]


def load_exports(
    exports, stored_rows=(), load_timestamp=LOAD_TIMESTAMP, lossless=False
):
    """Return the store's rows after upserting one batch of exports."""
    batch = {}
    for export in exports:
        for line, _, item, value in export.cells(lossless):
            batch.setdefault(
                (line.time, item),
                (
                    line.time,
                    item,
                    value,
                    export.base_name,
                    load_timestamp,
                    *get_month(line.time),
                ),
            )
    retained = {
        row[:2]: row
        for row in stored_rows
        if row[:2] not in batch or row[4] > load_timestamp
    }
    return list((batch | retained).values())


def load_in_batches(exports, get_batch_key, get_load_timestamp):
    """Return the store's rows after loading one batch per ``get_batch_key(export)`` value, in ascending order."""
    stored_rows = []
    for key in sorted(set(map(get_batch_key, exports))):
        stored_rows = load_exports(
            [export for export in exports if get_batch_key(export) == key],
            stored_rows,
            get_load_timestamp(key),
        )
    return stored_rows


def get_current_rows(stored_rows):
    ranked = sorted(
        stored_rows, key=lambda row: (row[4], row[3], row[2] is not None, row[2] or "")
    )
    return list({row[:2]: (*row[:5], *get_month(row[0])) for row in ranked}.values())


def get_series_by_item(stored_rows):
    """Return each item's (time, numeric value) points, sorted by time."""
    series = {}
    for time, item, value, *_ in get_current_rows(stored_rows):
        if time and is_numeric(value):
            series.setdefault(item, []).append((time, float(value)))
    return {item: sorted(points) for item, points in series.items()}

"""Read standalone and zipped exports into a single DataFrame of text blocks.

Each block contains about a megabyte of complete, decoded lines plus its export's header. Any number of files and
layouts can therefore share one schema and one query plan, and no join is needed to match lines to their header.

Files too large for one task are read twice. The first pass collects metadata that cannot be derived from a single part:
whether the archive is corrupt anywhere, which encodings decode the whole export, and each part's line offset. Only
these few values per part are shuffled.
"""

from collections.abc import Iterator
from typing import BinaryIO
from zipfile import ZipFile, ZipInfo

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugelake.functions.paths import base_name, is_top_level, matches_any
from gaugelake.operators.tasks import map_records
from gaugelake.schema import (
    ARCHIVE_SUFFIX,
    CORRUPT_ARCHIVE,
    DECODED,
    EXPORT_SUFFIX,
    UNDECODABLE,
    UNMATCHED,
)
from gaugelake.settings import LoadSettings
from gaugelake.sources import decoding
from gaugelake.sources.archives import iter_part_entries, open_archive, unpack_part
from gaugelake.sources.parts import PART_BYTES, split_into_parts, open_part

BLOCK_SCHEMA = """
    file_path string, modified_at timestamp_ntz, member_no int, name string, status string,
    encoding string, has_bom boolean, head array<string>, first_body_line string, first_line_no long, text string
"""
PROBE_RESULT_SCHEMA = (
    "is_damaged boolean, member_fits array<long>, fits long, n_lines long"
)


def scan_exports(
    files: DataFrame,
    settings: LoadSettings,
    bodies: bool = True,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Read the files selected by ``settings`` and return their text blocks.

    Every selected standalone export, every ``.csv`` member and every corrupt archive has exactly one row with
    ``first_line_no`` 1, whose ``status`` records the outcome. Only decoded exports have text and additional rows, and
    only if ``bodies`` is set.
    """
    unsplit_df, split_df, n_split_tasks = split_into_parts(
        _select_files(files, settings), part_bytes
    )

    def read_parts(parts: Iterator[dict]) -> Iterator[dict]:
        for part in parts:
            path = part["file_path"]
            defaults = dict(
                file_path=path,
                modified_at=part["modified_at"],
                member_no=0,
                name=path,
                first_line_no=1,
            )
            with open_part(part) as stream:
                if "lines_before" not in part:
                    part.update(_probe_part(stream, part, settings), lines_before=0)
                yield from (
                    defaults | block
                    for block in _read_part(stream, part, settings, bodies)
                )

    def repartition_blocks(blocks: DataFrame) -> DataFrame:
        """Repartition blocks for parallel parsing, since each archive member or inline file is read by one task."""
        return (
            blocks.repartition("file_path", "member_no", "first_line_no")
            if bodies
            else blocks
        )

    blocks_df = map_records(unsplit_df, read_parts, BLOCK_SCHEMA)
    if "file_bytes" in files.columns:
        blocks_df = repartition_blocks(blocks_df)
    if split_df is not None:
        probed_df = _with_file_probe_results(split_df, settings).repartition(
            n_split_tasks
        )
        blocks_df = blocks_df.unionByName(
            repartition_blocks(map_records(probed_df, read_parts, BLOCK_SCHEMA))
        )
    return blocks_df.withColumn("source_file", base_name(F.col("name"))).drop("name")


def is_in_scope(settings: LoadSettings) -> Column:
    return F.lit(True) if settings.recursive else is_top_level(F.col("file_path"))


def is_first_block(*statuses: str) -> Column:
    """Return a predicate matching the first block of each export or archive with one of the given statuses."""
    return (F.col("first_line_no") == 1) & F.col("status").isin(*statuses)


def _select_files(files: DataFrame, settings: LoadSettings) -> DataFrame:
    """Select the files to load: archives regardless of name, and standalone exports whose base name matches."""
    path = F.col("file_path")
    any_suffix = F.lit(settings.any_suffix)
    is_matching_export = (any_suffix | path.endswith(EXPORT_SUFFIX)) & matches_any(
        base_name(path), settings.name_patterns
    )
    in_scope_df = files.filter(is_in_scope(settings)).withColumn(
        "is_archive", ~any_suffix & path.endswith(ARCHIVE_SUFFIX)
    )
    return in_scope_df.filter(F.col("is_archive") | is_matching_export)


def _with_file_probe_results(parts: DataFrame, settings: LoadSettings) -> DataFrame:
    """Probe the parts of split files, then add the file-level results and line offset to each part."""

    def probe_parts(records: Iterator[dict]) -> Iterator[dict]:
        for part in records:
            with open_part(part) as stream:
                yield part | _probe_part(stream, part, settings)

    probed_df = map_records(
        parts,
        probe_parts,
        StructType([*parts.schema, *StructType.fromDDL(PROBE_RESULT_SCHEMA)]),
    )
    file_window = Window.partitionBy("file_path")
    preceding_window = file_window.orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    aggregates = {
        "is_damaged": F.bool_or("is_damaged").over(file_window),
        "fits": F.bit_and("fits").over(file_window),
        "lines_before": F.coalesce(F.sum("n_lines").over(preceding_window), F.lit(0)),
    }
    return probed_df.withColumns(aggregates)


def _probe_part(stream: BinaryIO, part: dict, settings: LoadSettings) -> dict:
    """Detect a part's valid encodings. For archives, one pass verifies the members and probes those that match."""

    def probe_member(member: BinaryIO) -> dict:
        encodings = (
            settings.encodings if _matches_name_patterns(member.name, settings) else ()
        )
        return {"fits": decoding.probe_range(member, decoding.FULL_RANGE, encodings)[1]}

    if part["is_archive"]:
        entries = unpack_part(stream, part, probe_member)
        return {
            "is_damaged": entries is None,
            "member_fits": [entry.get("fits", 0) for entry in entries or ()],
        }
    n_lines, encoding_mask = decoding.probe_range(
        stream, (part["start"], part["end"]), settings.encodings
    )
    return {"n_lines": n_lines, "fits": encoding_mask}


def _read_part(
    stream: BinaryIO, part: dict, settings: LoadSettings, bodies: bool
) -> Iterator[dict]:
    """Yield the blocks of a probed part. Blocks from archive members include their own ``member_no`` and ``name``."""
    if not part["is_archive"]:
        encoding = decoding.select_encoding(part["fits"], settings.encodings)
        yield from _read_export(
            stream, encoding, bodies, (part["start"], part["end"]), part["lines_before"]
        )
    elif not part["is_damaged"]:
        with open_archive(stream) as archive:
            for (member_no, info), encoding_mask in zip(
                iter_part_entries(archive, part), part["member_fits"]
            ):
                member = {"member_no": member_no, "name": info.filename}
                yield from (
                    member | block
                    for block in _read_member(
                        archive, info, encoding_mask, settings, bodies
                    )
                )
    elif part["start"] == 0:
        yield {"status": CORRUPT_ARCHIVE}


def _matches_name_patterns(member_path: str, settings: LoadSettings) -> bool:
    return any(pattern in member_path for pattern in settings.name_patterns)


def _read_member(
    archive: ZipFile,
    info: ZipInfo,
    encoding_mask: int,
    settings: LoadSettings,
    bodies: bool,
) -> Iterator[dict]:
    if not info.filename.endswith(EXPORT_SUFFIX):
        return
    if not _matches_name_patterns(info.filename, settings):
        yield {"status": UNMATCHED}
        return
    with archive.open(info) as stream:
        yield from _read_export(
            stream,
            decoding.select_encoding(encoding_mask, settings.encodings),
            bodies,
            decoding.FULL_RANGE,
            0,
        )


def _read_export(
    stream: BinaryIO,
    encoding: str | None,
    bodies: bool,
    byte_range: tuple[int, int],
    line_offset: int,
) -> Iterator[dict]:
    """Yield the blocks in a byte range of an export. The first range always yields a row, even without text."""
    header = decoding.read_header(stream, encoding) | {
        "status": DECODED if encoding else UNDECODABLE
    }
    blocks = (
        decoding.read_text(stream, byte_range, encoding, line_offset + 1)
        if encoding and bodies
        else iter(())
    )
    if byte_range[0] == 0:
        yield header | next(blocks, {})
    yield from (header | block for block in blocks)

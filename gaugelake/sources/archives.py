"""ZIP archive reader. Large archives are split across tasks, each reading the entries that start in its byte range."""

import hashlib
import lzma
import struct
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO
from zipfile import BadZipFile, ZipFile, ZipInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.operators.tasks import map_records
from gaugelake.schema import ARCHIVE_SUFFIX, EXPORT_SUFFIX
from gaugelake.sources.parts import PART_BYTES, split_into_parts, open_part

ENTRY_SCHEMA = (
    "file_path string, member_no int, member_path string, n_bytes long, sha256 string"
)

# Raised for corrupt, encrypted or unsupported content. Storage errors are excluded so that they fail the task.
CORRUPTION_ERRORS = (
    BadZipFile,
    EOFError,
    OverflowError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    struct.error,
    zlib.error,
)
BZIP2_CORRUPTION_MESSAGE = "Invalid data stream"


def open_archive(stream: BinaryIO) -> ZipFile:
    """Open an archive, decoding member paths as UTF-8 and falling back to the ZIP default encoding."""
    try:
        return ZipFile(stream, metadata_encoding="utf-8")
    except UnicodeDecodeError:
        return ZipFile(stream)


def iter_part_entries(archive: ZipFile, part: dict) -> Iterator[tuple[int, ZipInfo]]:
    """Yield the entries that start in the part's byte range, numbered from 1 across the whole archive."""
    for member_no, info in enumerate(archive.infolist(), start=1):
        if (
            part["start"]
            <= min(max(info.header_offset, 0), archive.start_dir)
            < part["end"]
        ):
            yield member_no, info


def _hash_member(member: BinaryIO) -> dict:
    return {
        "sha256": hashlib.file_digest(member, "sha256").hexdigest(),
        "n_bytes": member.tell(),
    }


def unpack_part(
    stream: BinaryIO, part: dict, measure_fn: Callable[[BinaryIO], dict] = _hash_member
) -> list[dict] | None:
    """Return a part's entries with the ``measure_fn`` result for each export, or ``None`` if the part is corrupt.

    ``measure_fn`` must read the export to EOF so that its checksum is verified.
    """
    entries = []
    try:
        with open_archive(stream) as archive:
            for member_no, info in iter_part_entries(archive, part):
                metadata = (
                    _measure_member(archive, info, measure_fn)
                    if info.filename.endswith(EXPORT_SUFFIX)
                    else {}
                )
                entries.append(
                    {"member_no": member_no, "member_path": info.filename, **metadata}
                )
    except CORRUPTION_ERRORS:
        return None
    except OSError as error:
        if str(error) == BZIP2_CORRUPTION_MESSAGE:
            return None
        raise
    return entries


def _measure_member(
    archive: ZipFile, info: ZipInfo, measure_fn: Callable[[BinaryIO], dict]
) -> dict:
    if not 0 <= info.header_offset < archive.start_dir:
        raise BadZipFile(f"{info.filename} lies outside the archive")
    with archive.open(info) as member:
        return measure_fn(member)


def scan_archives(files: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Return one row per archive entry, including directories, plus one with ``member_no`` 0 per corrupt part."""

    def scan_parts(parts: Iterator[dict]) -> Iterator[dict]:
        for part in parts:
            with open_part(part) as stream:
                entries = unpack_part(stream, part)
            for entry in [{"member_no": 0}] if entries is None else entries:
                yield {"file_path": part["file_path"], **entry}

    unsplit_df, split_df, _ = split_into_parts(
        files.filter(F.col("file_path").endswith(ARCHIVE_SUFFIX)), part_bytes
    )
    return map_records(
        unsplit_df if split_df is None else unsplit_df.unionByName(split_df),
        scan_parts,
        ENTRY_SCHEMA,
    )


def find_corrupt_archives(entries: DataFrame) -> DataFrame:
    """Return the ``file_path`` of each archive that ``scan_archives`` flagged as corrupt."""
    return entries.filter(F.col("member_no") == 0).select("file_path").distinct()

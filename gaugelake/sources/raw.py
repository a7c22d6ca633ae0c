"""Direct file I/O from Spark tasks via PyArrow, for local or mounted disks, HDFS and object stores.

Spark's built-in file sources are unsuitable for input directories: they skip empty files and names starting with ``_``
or ``.``, and cannot seek within an archive or read one larger than 2 GiB. Spark's writers also cannot set file names.
"""

import errno
import io
import os
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from typing import BinaryIO

from pyarrow import fs

from gaugelake.sources.location import FolderEntry, Location

URL_PATTERN = re.compile(
    r"(?P<scheme>[^:/]+):(?://(?P<authority>[^/]*))?(?P<path>.*)", re.DOTALL
)
SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}
READ_BUFFER_BYTES = 1 << 20

_connections: dict[str, tuple[fs.FileSystem, str]] = {}


class _SeekableReader(io.BufferedReader):
    """Raises ``OSError`` on a seek before the start, like a regular file. ``zipfile`` needs this to detect short archives."""

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if whence == io.SEEK_END and offset < -self.raw.size():
            raise OSError(errno.EINVAL, "Seek before the start of the file")
        return super().seek(offset, whence)


def _resolve_filesystem(location: Location) -> tuple[fs.FileSystem, str]:
    scheme, authority, path = URL_PATTERN.fullmatch(location.url).groups("")
    root_uri = f"{SCHEME_ALIASES.get(scheme, scheme)}://{authority}/"
    if root_uri not in _connections:
        _connections[root_uri] = fs.FileSystem.from_uri(root_uri)
    filesystem, prefix = _connections[root_uri]
    return filesystem, prefix.rstrip("/") + path


def entries(folder: Location) -> Iterator[FolderEntry]:
    """List a directory non-recursively, following symlinks. Raise an error if the directory does not exist.

    Mounted directories are scanned lazily, skipping files that are moved during the scan. Other directories are listed
    in a single PyArrow call.
    """
    filesystem, path = _resolve_filesystem(folder)
    if not folder.is_mounted:
        for info in filesystem.get_file_info(fs.FileSelector(path)):
            yield FolderEntry(
                info.base_name,
                (info.mtime_ns or 0) // 1000,
                info.size or 0,
                not info.is_file,
            )
        return
    with os.scandir(path) as dir_entries:
        for entry in dir_entries:
            with suppress(FileNotFoundError):
                if entry.is_file() or entry.is_dir():
                    yield FolderEntry(
                        entry.name,
                        entry.stat().st_mtime_ns // 1000,
                        entry.stat().st_size,
                        entry.is_dir(),
                    )


def make_folder(folder: Location) -> None:
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)


def open_file(file: Location) -> BinaryIO:
    filesystem, path = _resolve_filesystem(file)
    return _SeekableReader(filesystem.open_input_file(path), READ_BUFFER_BYTES)


def write_file(file: Location, chunks: Iterable[bytes]) -> None:
    """Write to a temporary file and rename it, so a failed or retried task never leaves a partial file at the target."""
    filesystem, path = _resolve_filesystem(file)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.partial"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        for chunk in chunks:
            stream.write(chunk)
    filesystem.move(temp_path, path)

"""Paths on Hadoop-compatible file systems, with the directory operations that the DataFrame API lacks."""

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark import SparkContext


def _resolve_hadoop_path(path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    sc = SparkContext.getOrCreate()
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


class FolderEntry(NamedTuple):
    """A file or subdirectory in a directory listing. ``modified_at`` is in microseconds since the Unix epoch (UTC)."""

    name: str
    modified_at: int
    size: int
    is_folder: bool


@dataclass(frozen=True)
class Location:
    """A fully qualified path, such as ``file:/data/in`` or ``hdfs://name-node/data/in``.

    Methods that access the file system need the Spark session and are driver-only. Executors use ``sources.raw``.
    """

    url: str

    @classmethod
    def of(cls, path: "PathLike") -> Self:
        """Qualify ``path`` against the default file system, as ``spark.read`` would."""
        if isinstance(path, cls):
            return path
        filesystem, hadoop_path = _resolve_hadoop_path(str(path))
        return cls(filesystem.makeQualified(hadoop_path).toString())

    def __str__(self) -> str:
        return self.url

    def __truediv__(self, relative_path: str) -> "Location":
        if any(segment in ("", ".", "..") for segment in relative_path.split("/")):
            raise ValueError(f"{relative_path!r} is not a path inside {self}")
        return Location(f"{self.url.removesuffix('/')}/{relative_path}")

    @property
    def name(self) -> str:
        return self.url.rpartition("/")[2]

    @property
    def is_mounted(self) -> bool:
        """Whether this is a ``file:`` path that the operating system can open directly."""
        return self.url.startswith("file:")

    def holds(self, uri: str) -> bool:
        """Return whether a percent-encoded URI, as Spark reports for input files, is under this directory."""
        return unquote(uri).replace(":///", ":/", 1).startswith(f"{self}/")

    def shares_file_system(self, other: "Location") -> bool:
        return (
            _resolve_hadoop_path(self.url)[0].getUri()
            == _resolve_hadoop_path(other.url)[0].getUri()
        )

    def exists(self) -> bool:
        filesystem, path = _resolve_hadoop_path(self.url)
        return filesystem.exists(path)

    def n_bytes(self) -> int:
        filesystem, path = _resolve_hadoop_path(self.url)
        return filesystem.getContentSummary(path).getLength()

    def children(self) -> list["Location"]:
        """Return this directory's direct children sorted by name, or an empty list if it doesn't exist."""
        filesystem, path = _resolve_hadoop_path(self.url)
        statuses = filesystem.listStatus(path) if filesystem.exists(path) else []
        return [
            self / name
            for name in sorted(status.getPath().getName() for status in statuses)
        ]

    def entries(self) -> Iterator[FolderEntry]:
        """Yield this directory's direct children. The listing is paginated on HDFS and object stores."""
        filesystem, path = _resolve_hadoop_path(self.url)
        statuses = filesystem.listStatusIterator(path)
        while statuses.hasNext():
            status = statuses.next()
            name = status.getPath().getName()
            modified_at = status.getModificationTime() * 1000
            yield FolderEntry(name, modified_at, status.getLen(), status.isDirectory())

    def first_data_file(self) -> "Location | None":
        """Return the first file found that Spark would read, if any, without listing the whole directory."""
        filesystem, path = _resolve_hadoop_path(self.url)
        statuses = filesystem.listStatusIterator(path)
        while statuses.hasNext():
            if not (name := statuses.next().getPath().getName()).startswith(("_", ".")):
                return self / name
        return None

    def touch(self) -> None:
        filesystem, path = _resolve_hadoop_path(self.url)
        filesystem.create(path).close()

    def rename(self, target: "Location") -> None:
        filesystem, target_path = _resolve_hadoop_path(target.url)
        filesystem.mkdirs(target_path.getParent())
        if not filesystem.rename(_resolve_hadoop_path(self.url)[1], target_path):
            raise OSError(f"Could not move {self} to {target}")

    def move_files_into(self, target: "Location") -> None:
        """Move this directory's files into ``target``, using a single rename if ``target`` doesn't exist yet."""
        if not target.exists():
            self.rename(target)
            return
        for file in self.children():
            file.rename(target / file.name)


class OwnedFolder:
    """A uniquely named directory. Only these directories can be deleted, and only by the job that created them."""

    def __init__(self, parent: Location, prefix: str):
        self.folder = parent / f"{prefix}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        filesystem, path = _resolve_hadoop_path(self.folder.url)
        filesystem.delete(path, True)


PathLike = str | os.PathLike | Location

"""List directories as DataFrames, and write DataFrame contents out as files.

A files DataFrame has ``file_path`` (relative to the directory) and ``modified_at``. Content is either stored inline in
``file_bytes`` or referenced on disk by ``location`` and ``size``. Every job that reads exports accepts both forms.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugelake.functions.cells import collect_with_positions, concat_by_position
from gaugelake.operators.tasks import map_records
from gaugelake.sources import raw
from gaugelake.sources.location import FolderEntry, Location, PathLike
from gaugelake.workspace import materialize, new_folder

LISTING_SCHEMA = "file_path string, modified_at timestamp_ntz, size long"
ENTRY_SCHEMA = f"{LISTING_SCHEMA}, is_folder boolean"
ENTRIES_PER_PAGE = 50_000
FOLDERS_PER_TASK = 32
LINES_PER_CHUNK = 1024


def list_files(
    spark: SparkSession, input_dir: PathLike, recursive: bool = False
) -> DataFrame:
    """List the files currently in a directory without reading their content. ``modified_at`` is in UTC.

    Listing a single directory can't be parallelized, so the driver pages through the top level. Executors list the
    subdirectories breadth-first, so a deep tree under any one of them is also distributed across tasks.
    """
    root = Location.of(input_dir)
    entries_df = level_df = _create_paged_dataframe(
        spark, raw.entries(root) if root.is_mounted else root.entries()
    )

    def list_children(parents: Iterator[dict]) -> Iterator[dict]:
        for parent in map(itemgetter("file_path"), parents):
            for entry in raw.entries(root / parent):
                yield {**entry._asdict(), "file_path": f"{parent}/{entry.name}"}

    while recursive and (n_subdirs := level_df.filter("is_folder").count()):
        subdirs_df = level_df.filter("is_folder").select("file_path")
        partitioned_df = subdirs_df.repartition(math.ceil(n_subdirs / FOLDERS_PER_TASK))
        level_df = materialize(map_records(partitioned_df, list_children, ENTRY_SCHEMA))
        entries_df = entries_df.unionByName(level_df)
    files_df = entries_df.filter("NOT is_folder").drop("is_folder")
    return files_df.withColumn("location", F.concat(F.lit(f"{root}/"), "file_path"))


def _create_paged_dataframe(
    spark: SparkSession, entries: Iterable[FolderEntry]
) -> DataFrame:
    """Build a DataFrame from ``entries``, spilling each full page to shared storage before reading the next."""

    def to_dataframe(page: Sequence[FolderEntry]) -> DataFrame:
        dtypes = pa.string(), pa.timestamp("us"), pa.int64(), pa.bool_()
        columns = [
            pa.array([entry[index] for entry in page], dtype)
            for index, dtype in enumerate(dtypes)
        ]
        return spark.createDataFrame(
            pa.table(columns, names=["file_path", *FolderEntry._fields[1:]]),
            ENTRY_SCHEMA,
        )

    spill_dir = new_folder(spark, "listing")
    partial_page = ()
    for page in batched(entries, ENTRIES_PER_PAGE):
        if len(page) == ENTRIES_PER_PAGE:
            to_dataframe(page).write.parquet(str(spill_dir), "append")
        else:
            partial_page = page
    return (
        to_dataframe(partial_page).unionByName(
            spark.read.schema(ENTRY_SCHEMA).parquet(str(spill_dir))
        )
        if spill_dir.exists()
        else to_dataframe(partial_page)
    )


def write_files(chunks: DataFrame, output_dir: PathLike) -> int:
    """Write one file per ``file_path`` from its ``data`` in ``chunk_no`` order, and return the file count.

    Each task holds only a few chunks in memory at a time, regardless of file size.
    """
    root = Location.of(output_dir)
    raw.make_folder(root)

    def write_partition(records: Iterator[dict]) -> Iterator[dict]:
        n_files = 0
        for file_path, file_chunks in groupby(records, itemgetter("file_path")):
            raw.write_file(root / file_path, map(itemgetter("data"), file_chunks))
            n_files += 1
        yield {"n_files": n_files}

    sorted_df = chunks.repartition("file_path").sortWithinPartitions(
        "file_path", "chunk_no"
    )
    counts_df = map_records(
        sorted_df.select("file_path", F.col("data").cast("binary")),
        write_partition,
        "n_files long",
    )
    return counts_df.agg(F.sum("n_files")).first()[0] or 0


def write_lines(lines: DataFrame, output_dir: PathLike, line_end: str = "\n") -> int:
    """Write (``file_path``, ``line_no``, ``line_text``) rows as UTF-8 files. Gaps in ``line_no`` become empty lines.

    Lines are sorted into chunks in parallel, so the task writing a file only has to append the finished chunks.
    """
    chunks_df = lines.groupBy(
        "file_path", F.floor(F.col("line_no") / LINES_PER_CHUNK).alias("chunk_no")
    ).agg(
        F.min("line_no").alias("first"),
        F.max("line_no").alias("last"),
        collect_with_positions(F.col("line_no"), F.col("line_text")).alias("lines"),
    )
    text_df = chunks_df.withColumn(
        "text", concat_by_position(F.col("lines"), line_end, origin=F.col("first"))
    )
    n_missing = (
        F.col("first")
        - F.lag("last", 1, 0).over(Window.partitionBy("file_path").orderBy("chunk_no"))
        - 1
    )
    data = F.concat(
        F.repeat(F.lit(line_end), n_missing.cast("int")), F.col("text"), F.lit(line_end)
    )
    return write_files(text_df.withColumn("data", data), output_dir)

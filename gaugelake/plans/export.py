"""Jobs that write CSV exports."""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.functions.cells import collect_with_positions, write_cell
from gaugelake.functions.items import split_item
from gaugelake.functions.paths import build_output_name
from gaugelake.functions.times import HOUR, epoch_seconds, format_time, period_index
from gaugelake.functions.values import format_value
from gaugelake.operators.hot_keys import HOT_KEY_ROWS
from gaugelake.operators.lookup import Lookup, salt
from gaugelake.operators.merge import current_rows, hour_slot
from gaugelake.operators.reshape import export_order
from gaugelake.operators.sizing import sized_partitions
from gaugelake.operators.tasks import map_records, map_to_rows
from gaugelake.plans.intake import StagedExports
from gaugelake.schema import EXPORT_KEY_COLUMNS, HEADER_LINES, READING_COLUMNS
from gaugelake.settings import EVERY_EXPORT, LoadSettings
from gaugelake.sources.files import write_files, write_lines
from gaugelake.sources.location import PathLike
from gaugelake.workspace import LARGE_ROW_WRITE_OPTIONS, ScratchFolder, materialize

LOAD_KEY = ["source_file", "created_at"]
LOAD_HOUR_KEY = [*LOAD_KEY, "hour"]


def export_wide(
    readings: DataFrame, output_dir: PathLike, hot_key_rows: int | None = HOT_KEY_ROWS
) -> DataFrame:
    """Write the current rows as reloadable wide-format exports, one per source file and load timestamp.

    Returns the lines written. Each file name is prefixed with a hash of its source file and load timestamp to avoid
    name collisions. Body lines have a trailing comma, so dropping the last column loses no data.

    For a compacted store, pass ``hot_key_rows=None`` to skip the hot key detection scan.
    """
    with ScratchFolder(readings.sparkSession) as scratch, sized_partitions(readings):
        current_df = current_rows(
            readings.select(*READING_COLUMNS).filter(F.col("reading_time").isNotNull()),
            hot_key_rows,
        )
        value_text = format_value(
            F.col("reading_value"), dict(readings.dtypes)["reading_value"]
        )
        series_df = scratch.table(
            _group_hourly_series(current_df.withColumn("reading_value", value_text)),
            **LARGE_ROW_WRITE_OPTIONS
        )
        column_no = F.row_number().over(Window.partitionBy(*LOAD_KEY).orderBy("item"))
        n_columns = F.count("*").over(Window.partitionBy(*LOAD_KEY))
        layout = (
            series_df.select(*LOAD_KEY, "item")
            .distinct()
            .withColumns({"column_no": column_no, "n_columns": n_columns})
        )
        column_lookup = Lookup(layout, [*LOAD_KEY, "item"], scratch)
        body_lines = scratch.table(
            _build_hourly_lines(column_lookup.join(series_df, F.col("hour")))
        )
        lines = materialize(
            _build_header_lines(column_lookup.facts).unionByName(
                _number_across_hours(body_lines)
            )
        )
        write_lines(lines, output_dir)
    return lines.drop("file_path")


def _file_path() -> Column:
    return build_output_name(
        F.col("source_file"), F.sha2(F.to_json(F.struct(*LOAD_KEY)), 256)
    ).alias("file_path")


def _group_hourly_series(readings: DataFrame) -> DataFrame:
    """Collect ``times`` and ``cells`` arrays per export, hour and item, so that later stages shuffle fewer rows.

    The slot is a redundant grouping key, but it lets Spark reuse the partitioning from the deduplication step.
    """
    hour = period_index(epoch_seconds(F.col("reading_time")), HOUR).alias("hour")
    reading = F.struct(
        "reading_time", write_cell(F.col("reading_value")).cast("binary").alias("cell")
    )
    hourly_groups = readings.withColumn("reading", reading).groupBy(
        hour, hour_slot(), "item", *LOAD_KEY
    )
    series_df = hourly_groups.agg(F.collect_list("reading").alias("all"))
    return series_df.withColumns(
        {"times": F.col("all.reading_time"), "cells": F.col("all.cell")}
    ).drop("all", "_slot")


def _build_header_lines(layout: DataFrame) -> DataFrame:
    def build_line(index: int) -> Column:
        header_cell = F.translate(
            F.coalesce(F.get(split_item(F.col("item")), index), F.lit("")),
            ",\r\n",
            "   ",
        )
        return F.concat(
            F.lit(","),
            F.array_join(
                collect_with_positions(F.col("column_no"), header_cell)["text"], ","
            ),
        )

    headers = layout.groupBy(*LOAD_KEY).agg(
        F.array(*map(build_line, range(HEADER_LINES))).alias("lines")
    )
    lines = headers.select(
        *LOAD_KEY, F.posexplode("lines").alias("offset", "line_text")
    )
    return lines.select(
        *LOAD_KEY,
        (F.col("offset") + 1).cast("long").alias("line_no"),
        "line_text",
        _file_path()
    )


def _build_hourly_lines(series_df: DataFrame) -> DataFrame:
    """Build body lines numbered within each hour, so that a large export is distributed across tasks."""

    def transpose(records: Iterator[dict]) -> Iterator[dict]:
        for key, group in groupby(records, itemgetter(*LOAD_HOUR_KEY)):
            columns = list(group)
            times = np.unique(np.concatenate([column["times"] for column in columns]))
            # An empty cell at each end produces the comma after the timestamp and the trailing comma.
            grid = np.full((len(times), columns[0]["n_columns"] + 2), b"", object)
            for column in columns:
                grid[np.searchsorted(times, column["times"]), column["column_no"]] = (
                    column["cells"]
                )
            cells = [b",".join(row) for row in grid.tolist()]
            yield dict(
                zip(LOAD_HOUR_KEY, key),
                time=times,
                place=np.arange(1, len(times) + 1),
                cells=cells,
            )

    sorted_df = (
        series_df.drop("item")
        .repartition(*LOAD_HOUR_KEY)
        .sortWithinPartitions(*LOAD_HOUR_KEY)
    )
    fields = {"time": "timestamp_ntz", "place": "long", "cells": "binary"}
    lines = map_to_rows(
        sorted_df,
        transpose,
        fields,
        shared="source_file string, created_at string, hour long",
    )
    line_text = F.concat(format_time(F.col("time")), F.col("cells").cast("string"))
    return lines.select(*LOAD_HOUR_KEY, "place", line_text.alias("line_text"))


def _number_across_hours(lines: DataFrame) -> DataFrame:
    n_preceding = F.sum("count").over(
        Window.partitionBy(*LOAD_KEY).orderBy("hour")
    ) - F.col("count")
    offsets = (
        lines.groupBy(*LOAD_HOUR_KEY)
        .count()
        .select(*LOAD_HOUR_KEY, (n_preceding + HEADER_LINES).alias("offset"))
    )
    joined_df = lines.join(offsets.select("*", _file_path()), LOAD_HOUR_KEY)
    return joined_df.select(
        *LOAD_KEY,
        (F.col("offset") + F.col("place")).alias("line_no"),
        "line_text",
        "file_path"
    )


def transcode(
    files: DataFrame, output_dir: PathLike, settings: LoadSettings = EVERY_EXPORT
) -> DataFrame:
    """Rewrite exports as plain UTF-8 with LF line endings, deduplicating by content and keeping the first copy.

    Returns one row per export with the size and SHA-256 of its normalized content, its number of copies and whether it
    was kept. Output file names are prefixed with that digest.
    """
    with ScratchFolder(files.sparkSession) as scratch:
        blocks = StagedExports(files, settings, scratch).blocks.filter(
            F.col("text").isNotNull()
        )
        data = F.concat("text", F.lit("\n")).cast("binary")
        chunks = blocks.select(
            *EXPORT_KEY_COLUMNS,
            "source_file",
            F.col("first_line_no").alias("chunk_no"),
            data.alias("data")
        )
        digests = scratch.table(_compute_export_digests(chunks)).withColumn(
            "place", F.struct(*export_order())
        )
        copy_counts = digests.groupBy("sha256").agg(
            F.count("*").alias("n_copies"), F.min("place").alias("first")
        )
        is_kept = (F.col("place") == F.col("first")).alias("is_kept")
        joined_df = Lookup(copy_counts, ["sha256"], scratch).join(
            digests, salt(*EXPORT_KEY_COLUMNS)
        )
        exports = materialize(
            joined_df.select(
                *EXPORT_KEY_COLUMNS, "n_lines", "n_bytes", "sha256", "n_copies", is_kept
            )
        )
        output_chunks = chunks.join(
            exports.filter("is_kept").select(*EXPORT_KEY_COLUMNS, "sha256"),
            list(EXPORT_KEY_COLUMNS),
        )
        write_files(
            output_chunks.withColumn(
                "file_path", build_output_name(F.col("source_file"), F.col("sha256"))
            ),
            output_dir,
        )
    return exports


def _compute_export_digests(chunks: DataFrame) -> DataFrame:
    """Hash each export by streaming its chunks in order, since partial SHA-256 digests can't be combined."""

    def hash_exports(records: Iterator[dict]) -> Iterator[dict]:
        for export_key, export_chunks in groupby(
            records, itemgetter(*EXPORT_KEY_COLUMNS)
        ):
            digest, n_lines, n_bytes = hashlib.sha256(), 0, 0
            for data in map(itemgetter("data"), export_chunks):
                digest.update(data)
                n_lines = n_lines + data.count(b"\n")
                n_bytes = n_bytes + len(data)
            yield dict(
                zip(EXPORT_KEY_COLUMNS, export_key),
                n_lines=n_lines,
                n_bytes=n_bytes,
                sha256=digest.hexdigest(),
            )

    sorted_df = (
        chunks.repartition(*EXPORT_KEY_COLUMNS)
        .sortWithinPartitions(*EXPORT_KEY_COLUMNS, "chunk_no")
        .select(*EXPORT_KEY_COLUMNS, "data")
    )
    return map_records(
        sorted_df,
        hash_exports,
        "file_path string, member_no int, n_lines long, n_bytes long, sha256 string",
    )

"""Unpivot a stream of export lines that arrive individually and in any order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugelake.functions.items import build_header_items, parse_header_fields
from gaugelake.operators.lookup import Lookup
from gaugelake.operators.reshape import validate_lines, is_body_line, unpivot
from gaugelake.schema import HEADER_LINES, KEY_COLUMNS
from gaugelake.sources.location import PathLike
from gaugelake.streaming.tables import BatchLog, DoubleBufferedTable
from gaugelake.workspace import ScratchFolder

LINES_SCHEMA = "file_path string, line_no long, line_text string"
CELLS_SCHEMA = "file_path string, line_no long, column_no int, reading_time timestamp_ntz, item string, reading_value string"
LINES_PER_BUCKET = 50_000


class LineStreamReadings(BatchLog):
    """Readings parsed from a stream of (``file_path``, ``line_no``, ``line_text``) rows, one per body line and header item.

    A stream-stream join would keep every line in state indefinitely and send all lines of a large file to one task.
    This table buffers only the lines of files whose header is still incomplete. A complete header is parsed once and
    appended to a log, where later batches look it up by file path.
    """

    def __init__(self, spark: SparkSession, path: PathLike):
        super().__init__(spark, path, CELLS_SCHEMA)
        self.held = DoubleBufferedTable(spark, self.folder / "_held", LINES_SCHEMA)
        self.headers = BatchLog(
            spark,
            self.folder / "_headers" / "log",
            "file_path string, items array<string>",
        )

    def follow(self, lines_df: DataFrame) -> DataStreamWriter:
        return lines_df.writeStream.foreachBatch(self.add_lines)

    def add_lines(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = batch_df.unionByName(self.held.left_by(batch_id - 1))
        new_headers_df = _parse_complete_headers(
            lines_df.filter(F.col("line_no") <= HEADER_LINES)
        )
        self.headers.write(new_headers_df, batch_id)
        # A redelivered header is logged again, so the log may contain duplicates.
        headers_df = self.headers.read().join(
            lines_df.select("file_path").distinct(), "file_path", "left_semi"
        )
        with ScratchFolder(self.spark) as scratch:
            header_lookup = Lookup(
                headers_df.drop("batch_id").dropDuplicates(["file_path"]),
                ["file_path"],
                scratch,
            )
            joined_df = header_lookup.join(
                lines_df, F.floor(F.col("line_no") / LINES_PER_BUCKET), "left"
            )
            cells_df = unpivot(
                validate_lines(
                    joined_df.filter(F.col("items").isNotNull() & is_body_line())
                )
            )
            self.write(
                cells_df.select(
                    "file_path", "line_no", "column_no", *KEY_COLUMNS, "reading_value"
                ),
                batch_id,
            )
            self.held.write(
                joined_df.filter(F.col("items").isNull())
                .drop("items")
                .hint("rebalance"),
                batch_id,
            )

    def read(self) -> DataFrame:
        return super().read().drop("batch_id")


def _parse_complete_headers(header_lines_df: DataFrame) -> DataFrame:
    header = F.array(
        *(
            F.max(F.when(F.col("line_no") == n + 1, F.col("line_text")))
            for n in range(HEADER_LINES)
        )
    )
    headers_df = header_lines_df.groupBy("file_path").agg(header.alias("head"))
    complete_df = headers_df.filter(F.forall("head", lambda line: line.isNotNull()))
    return complete_df.select(
        "file_path",
        build_header_items(parse_header_fields(F.col("head"))).alias("items"),
    )

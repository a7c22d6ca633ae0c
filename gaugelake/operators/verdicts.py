"""File-level and line-level validation results, computed in a single pass over the blocks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.operators.reshape import validate_lines, export_width, is_body_line
from gaugelake.schema import DECODED, EXPORT_KEY_COLUMNS, VALID, UNMATCHED


def build_verdicts(blocks: DataFrame) -> DataFrame:
    """Return one row per body line, plus one with ``line_no`` 0 per export or corrupt archive.

    For a line, ``verdict`` is its fault, or ``sound`` if it is valid. For a file, it is the file's status.
    """
    # Prepend an empty line to each block as a placeholder for the file-level row.
    exploded_lines = F.posexplode(
        F.split(F.concat_ws("\n", F.lit(""), "text"), "\n", -1)
    ).alias("offset", "line_text")
    offset = F.col("offset")
    first_line_no = F.col("first_line_no")
    numbered_lines = (
        blocks.withColumn("width", export_width())
        .select("*", exploded_lines)
        .withColumn(
            "line_no",
            F.when(offset > 0, first_line_no + offset - 1).when(first_line_no == 1, 0),
        )
        .filter(is_file() | is_body_line())
    )
    verdict = F.when(is_file(), F.col("status")).otherwise(
        F.coalesce("fault", F.lit(VALID))
    )
    return validate_lines(numbered_lines).withColumn("verdict", verdict).drop("fault")


def is_file(*statuses: str) -> Column:
    """Match the export-level and archive-level rows of ``build_verdicts``, optionally restricted to ``statuses``."""
    is_file_row = F.col("line_no") == 0
    return is_file_row & F.col("status").isin(*statuses) if statuses else is_file_row


def faults(blocks: DataFrame) -> DataFrame:
    """Return corrupt archives, undecodable exports and invalid lines. Like ``unpivot``, this filters via explode."""
    is_fault = ~F.col("verdict").isin(VALID, DECODED, UNMATCHED)
    return build_verdicts(blocks).select(
        *EXPORT_KEY_COLUMNS,
        "line_no",
        F.explode(F.when(is_fault, F.array("verdict"))).alias("fault"),
        F.when(~is_file(), F.col("line_text")).alias("line_text"),
    )

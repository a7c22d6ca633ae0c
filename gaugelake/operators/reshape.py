"""Reshape wide to long: parse blocks of export text into validated lines, then unpivot to one row per cell."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.cells import cell_text, has_unclosed_quote, split_cells
from gaugelake.functions.items import (
    build_column_items,
    build_header_items,
    parse_header_fields,
)
from gaugelake.functions.times import parse_time
from gaugelake.schema import DECODED, EXPORT_KEY_COLUMNS, HEADER_LINES

READ_ORDER_TYPE = "struct<is_zipped: boolean, file_path: string, member_no: int, line_no: bigint, column_no: int>"


def export_width() -> Column:
    """Return the number of cells in the first body line of a block's export, or 0 if it has no body."""
    first_line = F.col("first_body_line")
    return F.when(first_line.isNull(), 0).otherwise(F.size(split_cells(first_line)))


def with_layout(blocks: DataFrame, last_column: str = "drop") -> DataFrame:
    """Infer each decoded export's column layout, once per block.

    Adds ``width``, ``named_items`` (the items in the header), ``body_items`` (the items of columns 2 to the width),
    ``items`` (the body items that ``last_column`` keeps) and ``items_digest`` (a hash that identifies ``items``).
    """
    decoded = blocks.filter(F.col("status") == DECODED)
    width = F.col("width")
    with_header = decoded.withColumns(
        {
            "named_items": build_header_items(parse_header_fields(F.col("head"))),
            "width": export_width(),
        }
    )
    with_body_items = with_header.withColumn(
        "body_items", build_column_items(F.col("named_items"), width)
    )
    keeps_last = F.lit(last_column == "auto") & (width <= F.size("named_items") + 1)
    n_items = F.greatest(width - F.when(keeps_last, 1).otherwise(2), F.lit(0))
    with_items = with_body_items.withColumn("items", F.slice("body_items", 1, n_items))
    return with_items.withColumn(
        "items_digest", F.unhex(F.sha2(F.to_json("items"), 256))
    )


def is_body_line() -> Column:
    return (F.col("line_no") > HEADER_LINES) & (F.col("line_text") != "")


def explode_body_lines(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per non-empty line below the header, with ``line_no`` and ``line_text``."""
    lines = blocks.select(
        "*", F.posexplode(F.split("text", "\n", -1)).alias("offset", "line_text")
    )
    numbered = lines.withColumn("line_no", F.col("first_line_no") + F.col("offset"))
    return numbered.drop("text", "offset").filter(is_body_line())


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add ``cells``, ``time_text``, ``reading_time`` and ``fault``, which is null for valid lines.

    The ``too_wide`` check applies only if the input has a ``width`` column.
    """
    line = F.col("line_text")
    time_text = F.col("time_text")
    is_too_wide = (
        F.size("cells") > F.col("width") if "width" in lines.columns else F.lit(False)
    )
    fault = (
        F.when(has_unclosed_quote(line), "open_quote")
        .when(is_too_wide, "too_wide")
        .when(time_text.isNotNull() & F.col("reading_time").isNull(), "bad_time")
    )
    return (
        lines.withColumn("cells", split_cells(line))
        .withColumn("time_text", cell_text(F.get("cells", 0)))
        .withColumn("reading_time", parse_time(time_text))
        .withColumn("fault", fault)
    )


def parse_blocks(blocks: DataFrame, last_column: str = "drop") -> DataFrame:
    """Parse all decoded exports into validated body lines, each with its export's layout."""
    return validate_lines(explode_body_lines(with_layout(blocks, last_column)))


def unpivot(lines: DataFrame) -> DataFrame:
    """Return one row per valid line and entry of its ``items``, with ``column_no``, ``item`` and ``reading_value``.

    Empty and missing cells become nulls. Invalid lines explode to zero rows rather than being filtered out, because a
    filter would be pushed down below the parsing and evaluate it again.
    """
    valid_items = F.when(F.col("fault").isNull(), F.col("items"))
    cells = lines.select("*", F.posexplode(valid_items).alias("offset", "item"))
    offset = F.col("offset")
    return cells.withColumns(
        {
            "column_no": offset + 2,
            "reading_value": cell_text(F.get("cells", offset + 1)),
        }
    )


def export_order() -> list[Column]:
    """Return the order in which a load reads exports: plain files before zipped ones, then by path and member."""
    return [
        (F.col("member_no") > 0).alias("is_zipped"),
        *map(F.col, EXPORT_KEY_COLUMNS),
    ]


def read_order() -> Column:
    """Return a cell's position in the load's read order, as a sortable struct."""
    return F.struct(*export_order(), "line_no", "column_no")

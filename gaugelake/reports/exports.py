"""Reports on export encodings, headers and columns. Every report takes a DataFrame of files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.functions.cells import cell_text
from gaugelake.functions.items import (
    build_header_items,
    parse_header_fields,
    get_duplicate_indices,
)
from gaugelake.functions.values import BOOLEAN_PATTERN, INTEGER_PATTERN, is_numeric
from gaugelake.operators.reshape import (
    explode_body_lines,
    validate_lines,
    parse_blocks,
    unpivot,
    with_layout,
)
from gaugelake.schema import DECODED, EXPORT_KEY_COLUMNS, UNDECODABLE
from gaugelake.settings import EVERY_EXPORT, LoadSettings
from gaugelake.sources.exports import is_first_block, scan_exports


def _scan_headers(
    files: DataFrame, settings: LoadSettings, *statuses: str
) -> DataFrame:
    return scan_exports(files, settings, bodies=False).filter(is_first_block(*statuses))


def detect_encodings(
    files: DataFrame, settings: LoadSettings = EVERY_EXPORT
) -> DataFrame:
    """Return each export's encoding (null if undecodable), with the header's names line as a decoded sample."""
    exports = _scan_headers(files, settings, DECODED, UNDECODABLE)
    return exports.select(
        *EXPORT_KEY_COLUMNS,
        "source_file",
        "encoding",
        "has_bom",
        F.get("head", 1).alias("names_line")
    )


def build_header_catalog(
    files: DataFrame, settings: LoadSettings = EVERY_EXPORT
) -> DataFrame:
    """Return the ID, name, unit and item of every column declared in each export's header."""
    header_fields = F.col("pieces")
    headers = _scan_headers(files, settings, DECODED).select(
        *EXPORT_KEY_COLUMNS, parse_header_fields(F.col("head")).alias("pieces")
    )
    with_items = headers.withColumns(
        {
            "repeat_no": get_duplicate_indices(header_fields),
            "item": build_header_items(header_fields),
        }
    )
    columns = with_items.select(
        *EXPORT_KEY_COLUMNS, F.posexplode(F.arrays_zip("pieces", "repeat_no", "item"))
    )
    return columns.select(
        *EXPORT_KEY_COLUMNS,
        (F.col("pos") + 2).alias("column_no"),
        "col.pieces.*",
        "col.repeat_no",
        "col.item"
    )


def summarize_header_layouts(
    files: DataFrame, settings: LoadSettings = EVERY_EXPORT
) -> DataFrame:
    """Return each distinct sequence of header items, with its export counts and when it was first and last seen."""
    headers = _scan_headers(files, settings, DECODED).withColumn(
        "items", build_header_items(parse_header_fields(F.col("head")))
    )
    layouts = headers.groupBy(F.array_join("items", ",").alias("layout")).agg(
        F.max(F.size("items")).alias("n_items"),
        F.count("*").alias("n_exports"),
        F.count_if(F.col("member_no") > 0).alias("n_zipped"),
        F.min("modified_at").alias("first_seen"),
        F.max("modified_at").alias("last_seen"),
    )
    return layouts.filter(F.col("n_items") > 0)


def infer_column_types(
    files: DataFrame, settings: LoadSettings = LoadSettings()
) -> DataFrame:
    """Infer the narrowest type of each item column, and the common type across all item columns of its export."""
    lines = parse_blocks(scan_exports(files, settings), settings.last_column)
    # Treat invalid lines as blank so that an export with no valid lines still reports its columns.
    masked_lines = lines.withColumns(
        {"cells": F.when(F.col("fault").isNull(), F.col("cells")), "fault": F.lit(None)}
    )
    value = F.col("reading_value")
    column_type = (
        F.when(F.bool_and(value.rlike(INTEGER_PATTERN)), "integer")
        .when(F.bool_and(is_numeric(value)), "float")
        .when(F.bool_and(value.rlike(BOOLEAN_PATTERN)), "boolean")
        .otherwise("string")
    )
    columns = (
        unpivot(masked_lines)
        .groupBy(*EXPORT_KEY_COLUMNS, "column_no", "item")
        .agg(F.count(value).alias("n_values"), column_type.alias("column_type"))
    )
    types = F.sort_array(
        F.collect_set("column_type").over(Window.partitionBy(*EXPORT_KEY_COLUMNS))
    )
    is_mixed_numeric = types == F.lit(["float", "integer"])
    common_type = (
        F.when(F.size(types) == 1, types[0])
        .when(is_mixed_numeric, "float")
        .otherwise("string")
    )
    return columns.withColumn("value_type", common_type)


def audit_dropped_columns(
    files: DataFrame, settings: LoadSettings = LoadSettings()
) -> DataFrame:
    """Report which item and how many values each export loses when its last column is dropped."""
    width = F.col("width")
    last_column_info = {
        "dropped_item": F.get("body_items", width - 2),
        "has_header": F.size("named_items") >= width - 1,
    }
    blocks = (
        with_layout(scan_exports(files, settings))
        .filter(width >= 2)
        .withColumns(last_column_info)
    )
    is_valid = F.col("fault").isNull()
    return (
        validate_lines(explode_body_lines(blocks))
        .groupBy(*EXPORT_KEY_COLUMNS, "width", *last_column_info)
        .agg(
            F.count_if(is_valid).alias("n_lines"),
            F.count_if(
                is_valid & cell_text(F.get("cells", width - 1)).isNotNull()
            ).alias("n_lost"),
        )
    )

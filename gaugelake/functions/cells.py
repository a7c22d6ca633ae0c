"""Parse and format the cells of CSV data lines.

The column count varies between exports, so lines are parsed into arrays rather than rows with a fixed schema.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match a comma plus the next cell, and a fully quoted cell. Possessive quantifiers keep matching linear on long cells.
CELL_PATTERN = r',((?:"(?:[^"]++|"")*+"?+)?+[^,]*+)'
QUOTED_PATTERN = r'\A"(?:[^"]++|"")*+"\z'


def split_cells(line: Column) -> Column:
    """Split a line into raw cells, preserving quotes. The slower regex runs only on lines that contain a quote."""
    quote_aware_cells = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(CELL_PATTERN), 1
    )
    return F.when(line.contains('"'), quote_aware_cells).otherwise(
        F.split(line, ",", -1)
    )


def cell_text(cell: Column) -> Column:
    """Return the unquoted cell text, or null if it is empty."""
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = cell.startswith('"') & cell.rlike(QUOTED_PATTERN)
    return F.when(~cell.isin("", '""'), F.when(is_quoted, unquoted).otherwise(cell))


def has_unclosed_quote(line: Column) -> Column:
    n_quotes = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    return line.contains('"') & (n_quotes % 2 == 1)


def write_cell(value: Column) -> Column:
    """Format a value as a cell that ``cell_text`` can parse. Line breaks are unsupported, so they become spaces."""
    text = F.replace(F.replace(value, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return (
        F.when(value.isNull(), "")
        .when(value.contains(",") | value.contains('"'), quoted)
        .otherwise(text)
    )


def collect_with_positions(position: Column, text: Column) -> Column:
    """Collect strings in position order for ``concat_by_position``. Groups must be bounded, e.g. one line's cells."""
    return F.sort_array(
        F.collect_list(F.struct(position.alias("place"), text.alias("text")))
    )


def concat_by_position(entries: Column, separator: str, origin: Column) -> Column:
    """Build a delimited string with each entry at its position relative to ``origin``, leaving gaps empty."""

    def prepend_separators(entry: Column, index: Column) -> Column:
        prev_position = F.coalesce(F.get(entries, index - 1)["place"], origin)
        return F.concat(
            F.repeat(F.lit(separator), (entry["place"] - prev_position).cast("int")),
            entry["text"],
        )

    return F.array_join(F.transform(entries, prepend_separators), "")

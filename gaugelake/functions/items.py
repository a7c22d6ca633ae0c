"""Build and parse items: the ``id<|>name<|>unit`` column identifiers defined by an export's three header lines."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugelake.schema import HEADER_LINES, ITEM_SEPARATOR

ITEM_FIELDS = ("item_id", "item_name", "item_unit")
UNNAMED_ITEM_FORMAT = "column_%d"
EDGE_SPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how often the lambdas in ``body`` reference it."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def parse_header_fields(header_lines: Column) -> Column:
    """Parse the id, name and unit of each column after the first, up to the end of the shortest header line.

    Header lines are split on every comma, ignoring quoting. Whitespace is trimmed per line, not per field.
    """
    lines = [
        F.coalesce(F.get(header_lines, index), F.lit(""))
        for index in range(HEADER_LINES)
    ]
    split_lines = [
        F.split(F.regexp_replace(line, EDGE_SPACE_PATTERN, ""), ",", -1)
        for line in lines
    ]
    columns = F.arrays_zip(*split_lines).cast(
        f"array<struct<{', '.join(f'{name}: string' for name in ITEM_FIELDS)}>>"
    )
    return F.slice(columns, 2, F.least(*map(F.size, split_lines)) - 1)


def _concat_item_fields(fields: Column) -> Column:
    return F.transform(
        fields,
        lambda column: F.concat_ws(
            ITEM_SEPARATOR, *(column[name] for name in ITEM_FIELDS)
        ),
    )


def _count_prior_occurrences(texts: Column) -> Column:
    def count_prior_matches(text: Column, index: Column) -> Column:
        n_matches = F.size(
            F.filter(F.slice(texts, 1, index), lambda other: other == text)
        )
        return F.when(F.array_position(texts, text) > index, 0).otherwise(n_matches)

    return F.transform(texts, count_prior_matches)


def get_duplicate_indices(fields: Column) -> Column:
    """For each header column, count the preceding columns with the same concatenated item string."""
    return _let(_concat_item_fields(fields), _count_prior_occurrences)


def build_header_items(fields: Column) -> Column:
    """Build an item for each header column. Duplicates are suffixed ``_1``, ``_2``, ... from left to right."""

    def add_suffix(text: Column, duplicate_index: Column) -> Column:
        return F.concat_ws(
            "_", text, F.when(duplicate_index > 0, duplicate_index.cast("string"))
        )

    return _let(
        _concat_item_fields(fields),
        lambda texts: F.zip_with(texts, _count_prior_occurrences(texts), add_suffix),
    )


def build_column_items(header_items: Column, n_columns: Column) -> Column:
    """Return the items for columns 2 to ``n_columns``, using ``header_items`` and falling back to ``column_N``."""
    positions = F.sequence(F.lit(2), F.greatest(n_columns, F.lit(2)))
    items = F.zip_with(
        header_items,
        positions,
        lambda item, position: F.coalesce(
            item, F.format_string(UNNAMED_ITEM_FORMAT, position)
        ),
    )
    return F.slice(items, 1, F.greatest(n_columns - 1, F.lit(0)))


def split_item(item: Column) -> Column:
    """Split an item on its first two separators. Any duplicate suffix remains part of the unit."""
    return F.split(item, rf"\Q{ITEM_SEPARATOR}\E", len(ITEM_FIELDS))


def extract_item_fields(item: Column) -> list[Column]:
    """Extract ``item_id``, ``item_name`` and ``item_unit``. All are null if the item has fewer than two separators."""
    id_and_name = F.substring_index(item, ITEM_SEPARATOR, 2)
    fields = (
        F.substring_index(item, ITEM_SEPARATOR, 1),
        F.substring_index(id_and_name, ITEM_SEPARATOR, -1),
        F.substr(item, F.length(id_and_name) + len(ITEM_SEPARATOR) + 1),
    )
    return [
        F.when(id_and_name != item, field).alias(name)
        for field, name in zip(fields, ITEM_FIELDS)
    ]


def is_spacer(item: Column) -> Column:
    """Check whether the item is a blank column used only to separate groups of columns."""
    return item.startswith(ITEM_SEPARATOR * 2)

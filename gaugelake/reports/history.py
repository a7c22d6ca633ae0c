"""Version history of each reading across loads (SCD Type 2)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.operators.hot_keys import HOT_KEY_ROWS, hot_keys
from gaugelake.operators.lookup import Lookup, salt
from gaugelake.operators.merge import (
    first_row_per_key,
    input_order,
    union_stored_and_new,
    stored_tiebreak_order,
)
from gaugelake.operators.ordering import number_rows
from gaugelake.schema import KEY_COLUMNS, READING_COLUMNS


def build_reading_history(
    stored: DataFrame, staged: DataFrame, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return one row per version of each key, from the union of ``stored`` readings and parsed ``staged`` rows.

    A version starts at each load that changes the value and ends at ``valid_to``, which is null for the current one.
    Most keys have few rows and use a single window. Hot keys that appear in nearly every load, such as spacer rows
    with a null timestamp, are distributed across tasks instead to avoid skew.
    """
    combined = union_stored_and_new(stored.select(*READING_COLUMNS), staged)
    is_hot = hot_keys(combined, hot_key_rows)
    if is_hot is None:
        return _build_versions_with_window(combined)
    return _build_versions_with_window(combined.filter(~is_hot)).unionByName(
        _build_versions_with_self_join(combined.filter(is_hot))
    )


def _order_within_load() -> list[Column]:
    return [*input_order("seq_no"), *stored_tiebreak_order()]


def _version_columns(version_no: Column, valid_to: Column) -> list[Column | str]:
    base_columns = [
        *KEY_COLUMNS,
        version_no.cast("int").alias("version_no"),
        "reading_value",
        "source_file",
    ]
    return [
        *base_columns,
        F.col("created_at").alias("valid_from"),
        valid_to.alias("valid_to"),
    ]


def _build_versions_with_window(readings: DataFrame) -> DataFrame:
    key_window = Window.partitionBy(*KEY_COLUMNS).orderBy(
        "created_at", *_order_within_load()
    )

    def filter_changed_rows(df: DataFrame, column: str) -> DataFrame:
        has_changed = (F.row_number().over(key_window) == 1) | ~F.col(
            column
        ).eqNullSafe(F.lag(column).over(key_window))
        return df.withColumn("differs", has_changed).filter("differs")

    changes = filter_changed_rows(
        filter_changed_rows(readings, "created_at"), "reading_value"
    )
    return changes.select(
        *_version_columns(
            F.row_number().over(key_window), F.lead("created_at").over(key_window)
        )
    )


def _build_versions_with_self_join(readings: DataFrame) -> DataFrame:
    """Build versions for hot keys, emulating lag and lead with a self-join on a global row number."""

    def with_adjacent_row(df: DataFrame, offset: int) -> DataFrame:
        numbered = number_rows(
            df.select(*READING_COLUMNS), [*KEY_COLUMNS, "created_at"], "n"
        ).withColumn("key", F.struct(*KEY_COLUMNS))
        shifted = numbered.select(
            "key",
            (F.col("n") - offset).alias("n"),
            F.struct(*READING_COLUMNS).alias("neighbour"),
        )
        return numbered.join(shifted, ["key", "n"], "left")

    adjacent_row = F.col("neighbour")
    loads = with_adjacent_row(
        first_row_per_key(readings, _order_within_load(), [*KEY_COLUMNS, "created_at"]),
        offset=-1,
    )
    changes = loads.filter(
        adjacent_row.isNull()
        | ~adjacent_row["reading_value"].eqNullSafe(F.col("reading_value"))
    )
    versions = with_adjacent_row(changes, offset=1)
    with_first_row_no = Lookup(
        versions.groupBy("key").agg(F.min("n").alias("first_n")), ["key"]
    ).join(versions, salt("n"))
    return with_first_row_no.select(
        *_version_columns(F.col("n") - F.col("first_n") + 1, adjacent_row["created_at"])
    )

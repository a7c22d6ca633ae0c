"""Parse and format cell values without trimming or cleaning: ``NaN``, ``1,204.5`` and padded numbers remain text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

# Accepted formats for numbers, integers and booleans.
NUMBER_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]{1,2})?\z"
NUMBER_MAX_LENGTH = 40
INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
BOOLEAN_PATTERN = r"\A(?i:true|false)\z"


def is_numeric(value: Column) -> Column:
    return (F.octet_length(value) <= NUMBER_MAX_LENGTH) & value.rlike(NUMBER_PATTERN)


def to_number(value: Column) -> Column:
    """Cast the value to a double, or return null if it isn't numeric."""
    return F.when(is_numeric(value), value.try_cast("double"))


def try_cast_value(value: Column, value_type: str) -> Column:
    """Cast to ``value_type``, or return null if invalid. Spark's cast alone would accept ``10F`` as a number."""
    if isinstance(DataType.fromDDL(value_type), NumericType):
        value = F.when(is_numeric(value), value)
    elif value_type == "boolean":
        value = F.when(value.rlike(BOOLEAN_PATTERN), value)
    return value.try_cast(value_type)


def format_value(value: Column, value_type: str) -> Column:
    """Format a stored value as a string that ``try_cast_value`` can parse.

    Exponents are limited to two digits, so the decimal point is shifted for very large or very small values.
    """
    text = value.cast("string")
    if value_type != "double":
        return text
    # Guard the cast: each failure throws a costly internal exception, and most numbers have no exponent.
    exponent = F.when(
        text.contains("E"), F.split_part(text, F.lit("E"), F.lit(2)).try_cast("int")
    )
    sign = F.when(value < 0, "-").otherwise("")
    digits = F.translate(F.substring_index(text, "E", 1), "-.", "")
    fraction = F.coalesce(
        F.nullif(F.substr(digits, exponent - 97), F.lit("")), F.lit("0")
    )
    max_exponent_text = F.concat(
        sign, F.rpad(digits, exponent - 98, "0"), F.lit("."), fraction, F.lit("E99")
    )
    min_exponent_text = F.concat(
        sign, F.lit("0."), F.repeat(F.lit("0"), -100 - exponent), digits, F.lit("E-99")
    )
    return (
        F.when(exponent > 99, max_exponent_text)
        .when(exponent < -99, min_exponent_text)
        .otherwise(text)
    )


def numeric_aggregates(value_col: str = "reading_number") -> list[Column]:
    """Return the ``n_numeric``, ``min_value``, ``max_value`` and ``mean_value`` aggregates for a numeric column."""
    return [
        F.count(value_col).alias("n_numeric"),
        F.min(value_col).alias("min_value"),
        F.max(value_col).alias("max_value"),
        F.avg(value_col).alias("mean_value"),
    ]

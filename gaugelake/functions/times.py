"""Column expressions for timezone-naive logger timestamps.

``date_trunc``, ``date_format`` and ``unix_timestamp`` convert through the session time zone and shift timestamps that
fall in a daylight-saving gap, so this module uses intervals and plain casts instead.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400

# Match an export timestamp (year/month/day hour:minute:second) and the prefix of a load timestamp (ISO 8601).
TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
)
LOAD_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
)


def time_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def parse_time(text: Column) -> Column:
    """Parse an export timestamp, with or without zero padding. Return null if it is invalid."""
    return F.when(
        text.rlike(TIME_PATTERN),
        F.replace(text, F.lit("/"), F.lit("-")).try_cast("timestamp_ntz"),
    )


def format_time(time: Column) -> Column:
    """A time as an export's cell: ``2025/03/22 13:00:01``."""
    return F.replace(time.cast("string").substr(1, 19), F.lit("-"), F.lit("/"))


def parse_load_timestamp(text: Column) -> Column:
    """Parse a load timestamp, truncated to seconds. Return null if it doesn't start with a valid timestamp."""
    return F.when(
        text.rlike(LOAD_TIMESTAMP_PATTERN), text.substr(1, 19).try_cast("timestamp_ntz")
    )


def format_stamp(time: Column) -> Column:
    """Format a load timestamp with exactly six fractional digits, so that the strings sort chronologically."""
    text = F.replace(time.cast("string"), F.lit(" "), F.lit("T"))
    return F.rpad(F.rpad(text, F.greatest(F.length(text), F.lit(20)), "."), 26, "0")


def epoch_seconds(time: Column) -> Column:
    return (time - time_literal(datetime(1970, 1, 1))).cast("long")


def from_epoch_seconds(seconds: Column) -> Column:
    return time_literal(datetime(1970, 1, 1)) + seconds.cast("interval second")


def period_index(seconds: Column, period_seconds: int) -> Column:
    """Return the index of the epoch-aligned period of length ``period_seconds`` that contains ``seconds``."""
    return F.floor(seconds / period_seconds)


def period_start(time: Column, period_seconds: int) -> Column:
    """Round ``time`` down to the start of its period of length ``period_seconds``."""
    return from_epoch_seconds(
        period_index(epoch_seconds(time), period_seconds) * period_seconds
    )


def month_columns(time: str = "reading_time") -> list[Column]:
    """Derive ``reading_year`` and ``reading_month`` from a timestamp or date column. Both are null for null input."""
    return [F.year(time).alias("reading_year"), F.month(time).alias("reading_month")]

"""Month partitions, the unit in which the store is written and rewritten. Null timestamps map to ``(None, None)``."""

from calendar import monthrange
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.times import month_columns, time_literal
from gaugelake.schema import MONTH_COLUMNS, Month

# Maximum number of contiguous month ranges in a scan filter. Beyond this, the last range covers all the rest.
MAX_RANGES = 32


def with_month(df: DataFrame, time_column: str = "reading_time") -> DataFrame:
    return df.drop(*MONTH_COLUMNS).select("*", *month_columns(time_column))


def collect_months(df: DataFrame, time_column: str = "reading_time") -> set[Month]:
    """Collect the distinct months in ``df``. The result is bounded by the number of calendar months."""
    return {
        tuple(row)
        for row in df.select(*month_columns(time_column)).distinct().collect()
    }


def in_months(months: Collection[Month]) -> Column:
    """Match rows whose ``reading_year`` and ``reading_month`` are in ``months``. On a store, this prunes partitions."""
    year, month = map(F.col, MONTH_COLUMNS)
    return F.coalesce(year * 100 + month, F.lit(0)).isin(
        [(y or 0) * 100 + (m or 0) for y, m in months]
    )


def in_month_time_ranges(months: Collection[Month]) -> Column:
    """Combine ``in_months`` with matching ``reading_time`` ranges, which let any Parquet scan skip row groups."""
    time = F.col("reading_time")
    month_indices = {year * 12 + month - 1 for year, month in months if year}
    range_starts = sorted(
        index for index in month_indices if index - 1 not in month_indices
    )
    range_ends = sorted(
        index for index in month_indices if index + 1 not in month_indices
    )
    if len(range_starts) > MAX_RANGES:
        range_starts = range_starts[:MAX_RANGES]
        range_ends = [*range_ends[: MAX_RANGES - 1], range_ends[-1]]
    predicate = time.isNull() & F.lit((None, None) in months)
    for first, last in zip(range_starts, range_ends):
        year, month = last // 12, last % 12 + 1
        end = datetime.max.replace(year, month, monthrange(year, month)[1])
        predicate |= time.between(
            time_literal(datetime(first // 12, first % 12 + 1, 1)), time_literal(end)
        )
    return predicate & in_months(months)


def cluster_by_month(df: DataFrame, time_column: str = "reading_time") -> DataFrame:
    """Rebalance by month, so a small month goes to one task and a large month is split according to its size."""
    return with_month(df, time_column).hint("rebalance", *MONTH_COLUMNS)

"""Helpers for time series points: current rows that have a timestamp and a numeric value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.times import DAY, epoch_seconds, period_index
from gaugelake.functions.values import is_numeric
from gaugelake.operators.merge import current_rows
from gaugelake.operators.sizing import repartition_by_size
from gaugelake.schema import READING_COLUMNS

DAILY_SERIES_COLUMNS = ("item", "day", "seconds", "numbers")


def second() -> Column:
    return epoch_seconds(F.col("reading_time"))


def day() -> Column:
    return period_index(second(), DAY)


def get_timestamped_current_rows(readings: DataFrame) -> DataFrame:
    return current_rows(
        readings.select(*READING_COLUMNS).filter(F.col("reading_time").isNotNull())
    )


def extract_points(readings: DataFrame) -> DataFrame:
    """Return the ``item``, ``reading_time``, ``reading_number`` and ``source_file`` of every point."""
    value = F.col("reading_value")
    numeric_rows = get_timestamped_current_rows(readings).filter(is_numeric(value))
    return numeric_rows.select(
        "item",
        "reading_time",
        value.try_cast("double").alias("reading_number"),
        "source_file",
    )


def replicate_to_adjacent_days(
    points: DataFrame, look_back: int = 0, look_ahead: int = 0
) -> DataFrame:
    """Add ``second`` and ``day``, and replicate each point to the adjacent days whose window frames may include it.

    ``is_own`` is false on the replicas. For the original rows, a window partitioned by item and day then matches one
    partitioned by item alone, provided its frame stays within ``look_back`` and ``look_ahead`` seconds.
    """
    event_time = F.col("second")
    target_days = F.explode(
        F.sequence(
            period_index(event_time - look_ahead, DAY),
            period_index(event_time + look_back, DAY),
        )
    )
    replicated = points.withColumn("second", second()).withColumn("day", target_days)
    return replicated.withColumn(
        "is_own", F.col("day") == period_index(event_time, DAY)
    )


def collect_daily_series(points: DataFrame, look_back: int = 0) -> DataFrame:
    """Return one row per item and day, with ``seconds`` and ``numbers`` as arrays sorted by time.

    The arrays also cover the ``look_back`` seconds before the start of the day.
    """
    grouped = repartition_by_size(
        replicate_to_adjacent_days(points, look_back), "day", "item"
    ).groupBy("day", "item")
    daily_series = grouped.agg(
        F.sort_array(F.collect_list(F.struct("second", "reading_number"))).alias(
            "points"
        )
    )
    return daily_series.select(
        "item", "day", "points.second", "points.reading_number"
    ).toDF(*DAILY_SERIES_COLUMNS)

"""Cumulative counters, such as energy meters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def compute_daily_consumption(points: DataFrame) -> DataFrame:
    """Compute each item's daily counter increase, with its point and reset counts.

    Negative values are sentinels and are ignored. A decrease is treated as a counter reset to zero. Each day is
    aggregated independently, and only its first and last values are compared across days.
    """
    value = F.col("reading_number")
    valid_points = points.filter(value >= 0).withColumn(
        "reading_date", F.to_date("reading_time")
    )
    day_window = Window.partitionBy("item", "reading_date").orderBy("reading_time")
    increases = _with_increase(
        valid_points.withColumn("before", F.lag(value).over(day_window))
    )
    daily_totals = increases.groupBy("item", "reading_date").agg(
        F.count("*").alias("n_points"),
        F.count_if("is_reset").alias("n_resets"),
        F.sum("increase").alias("consumption"),
        F.min_by(value, "reading_time").alias("reading_number"),
        F.max_by(value, "reading_time").alias("last_number"),
    )
    previous_day_value = F.lag("last_number").over(
        Window.partitionBy("item").orderBy("reading_date")
    )
    return _with_increase(daily_totals.withColumn("before", previous_day_value)).select(
        "item",
        "reading_date",
        "n_points",
        (F.col("n_resets") + F.col("is_reset").cast("long")).alias("n_resets"),
        (F.col("consumption") + F.col("increase")).alias("consumption"),
    )


def _with_increase(df: DataFrame) -> DataFrame:
    value = F.col("reading_number")
    previous_value = F.coalesce("before", value)
    increase = F.when(value < previous_value, value).otherwise(value - previous_value)
    return df.withColumns({"is_reset": value < previous_value, "increase": increase})

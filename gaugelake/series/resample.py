"""Time series resampling: hourly aggregates, rolling statistics, grid interpolation and as-of joins."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    from_epoch_seconds,
    period_index,
)
from gaugelake.operators.merge import epoch_hour, hour_slot
from gaugelake.operators.sizing import n_tasks, repartition_by_size
from gaugelake.operators.tasks import map_to_rows
from gaugelake.series.points import (
    collect_daily_series,
    replicate_to_adjacent_days,
    second,
)

ROLLING_STATS_FIELDS = {
    "second": "long",
    "n_points": "long",
    "mean_value": "double",
    "min_value": "double",
    "max_value": "double",
}


def resample_hourly(points: DataFrame) -> DataFrame:
    """Return the count and the first, last, minimum, maximum and mean value per item and clock hour.

    A low-frequency logger has about one point per hour, so large inputs are repartitioned according to their size.
    Spark skips that shuffle if the points still have the partitioning used to select their current rows.
    """
    if n_partitions := n_tasks(points):
        points = points.repartition(n_partitions, hour_slot())
    hour_start = from_epoch_seconds(epoch_hour().cast("long") * HOUR)
    hourly_df = points.groupBy(hour_slot(), "item", hour_start.alias("hour_start")).agg(
        F.count("*").alias("n_points"),
        F.min_by("reading_number", "reading_time").alias("open_value"),
        F.max_by("reading_number", "reading_time").alias("close_value"),
        F.min("reading_number").alias("min_value"),
        F.max("reading_number").alias("max_value"),
        F.avg("reading_number").alias("mean_value"),
    )
    return hourly_df.drop("_slot")


def compute_rolling_stats(
    points: DataFrame, window_seconds: int = 5 * MINUTE
) -> DataFrame:
    """For each point at time ``t``, compute statistics of its item over the window ``(t - window_seconds, t]``.

    Uses NumPy because Spark's sliding frames re-aggregate every window row by row, which is many times slower at one
    point per second.
    """

    def aggregate_windows(days: Iterator[dict]) -> Iterator[dict]:
        for day in days:
            ends = np.flatnonzero(day["seconds"] >= day["day"] * DAY) + 1
            end_seconds = day["seconds"][ends - 1]
            starts = np.searchsorted(
                day["seconds"], end_seconds - window_seconds, side="right"
            )
            values, bounds = (
                np.append(day["numbers"], 0),
                np.column_stack([starts, ends]).ravel(),
            )
            sums, mins, maxes = (
                ufunc.reduceat(values, bounds)[::2]
                for ufunc in (np.add, np.minimum, np.maximum)
            )
            counts = ends - starts
            yield dict(
                zip(
                    ROLLING_STATS_FIELDS,
                    [end_seconds, counts, sums / counts, mins, maxes],
                ),
                item=day["item"],
            )

    stats_df = map_to_rows(
        collect_daily_series(points, look_back=window_seconds - 1),
        aggregate_windows,
        ROLLING_STATS_FIELDS,
        shared="item string",
    )
    return stats_df.select(
        "item",
        from_epoch_seconds(F.col("second")).alias("reading_time"),
        *list(ROLLING_STATS_FIELDS)[1:],
    )


def _with_next_point(points: DataFrame, max_gap: int) -> DataFrame:
    """Add ``second``, plus ``step`` and ``next_number`` if the item's next point is within ``max_gap`` seconds."""
    day_window = Window.partitionBy("item", "day").orderBy("second")
    lead_columns = {
        "step": F.lead("second").over(day_window) - F.col("second"),
        "next_number": F.lead("reading_number").over(day_window),
    }
    partitioned_df = repartition_by_size(
        replicate_to_adjacent_days(points, look_ahead=max_gap), "item", "day"
    )
    paired_df = partitioned_df.withColumns(lead_columns).filter("is_own")
    return paired_df.withColumn("step", F.when(F.col("step") <= max_gap, F.col("step")))


def interpolate_grid(
    points: DataFrame, grid_step: int = MINUTE, max_gap: int = 10 * MINUTE
) -> DataFrame:
    """Resample each item to a regular grid, interpolating linearly across gaps of at most ``max_gap`` seconds."""
    start = F.col("second")
    step = F.col("step")
    value = F.col("reading_number")
    first_tick = period_index(start - 1, grid_step) + 1
    last_tick = period_index(start + F.coalesce(step - 1, F.lit(0)), grid_step)
    grid_df = _with_next_point(points, max_gap).withColumn(
        "tick",
        F.explode(F.when(first_tick <= last_tick, F.sequence(first_tick, last_tick))),
    )
    elapsed = F.col("tick") * grid_step - start
    interpolated = value + (F.col("next_number") - value) * elapsed / step
    return grid_df.select(
        "item",
        from_epoch_seconds(F.col("tick") * grid_step).alias("grid_time"),
        F.when(elapsed > 0, interpolated).otherwise(value).alias("grid_value"),
        (elapsed > 0).alias("is_interpolated"),
    )


def align_to_meter(points: DataFrame, meter: str, max_age: int = MINUTE) -> DataFrame:
    """As-of join all other items' points to the latest ``meter`` point that is at most ``max_age`` seconds old.

    Each meter point is forward-filled over the seconds in which it is the latest. This produces at most one row per
    second and turns the as-of join into an equi-join on ``second``.
    """
    last_second = F.col("second") + F.coalesce(F.col("step") - 1, F.lit(max_age))
    meter_df = _with_next_point(points.filter(F.col("item") == meter), max_age).select(
        F.explode(F.sequence("second", last_second)).alias("second"),
        F.col("reading_time").alias("meter_time"),
        F.col("reading_number").alias("meter_value"),
    )
    aligned_df = (
        points.filter(F.col("item") != meter)
        .withColumn("second", second())
        .join(meter_df, "second", "left")
    )
    return aligned_df.select(
        "item", "reading_time", "reading_number", "meter_time", "meter_value"
    )

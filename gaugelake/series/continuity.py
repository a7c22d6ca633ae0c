"""Gap detection, forward filling and flatline detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.functions.times import DAY, MINUTE, from_epoch_seconds, period_index
from gaugelake.operators.lookup import Lookup
from gaugelake.operators.ordering import carry_forward
from gaugelake.operators.sizing import repartition_by_size
from gaugelake.series.points import day, second, get_timestamped_current_rows
from gaugelake.workspace import LARGE_ROW_WRITE_OPTIONS, materialize


def find_sampling_gaps(readings: DataFrame, tolerance: int = 3) -> DataFrame:
    """Find sampling intervals longer than ``tolerance`` times the item's most frequent interval."""
    intervals = _compute_intervals(readings)
    interval = F.col("gap_seconds")
    modal_interval = F.col("usual_step")
    frequencies = intervals.groupBy("item", interval).count()
    modal_intervals = frequencies.groupBy("item").agg(
        F.min_by(interval, F.struct(-F.col("count"), interval)).alias("usual_step")
    )
    gaps = (
        Lookup(modal_intervals, ["item"])
        .join(intervals, spread_by=F.col("day"))
        .filter(interval > tolerance * modal_interval)
    )
    return gaps.select(
        "item",
        from_epoch_seconds(F.col("start")).alias("gap_start"),
        from_epoch_seconds(F.col("end")).alias("gap_end"),
        interval,
        modal_interval,
        (F.ceil(interval / modal_interval) - 1).alias("n_missing"),
    )


def _compute_intervals(readings: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive timestamps for each item.

    The pairs are exploded from one materialized row per item and day, so a second pass is cheap.
    """
    grouped = readings.filter(F.col("reading_time").isNotNull()).groupBy(
        day().alias("day"), "item"
    )
    collected = grouped.agg(F.sort_array(F.collect_set(second())).alias("seconds"))
    bounds = {"first": F.array_min("seconds"), "last": F.array_max("seconds")}
    daily_times = materialize(collected.withColumns(bounds), **LARGE_ROW_WRITE_OPTIONS)

    exploded = daily_times.select("*", F.posexplode("seconds").alias("place", "start"))
    within_days = exploded.select(
        "item", "day", "start", F.get("seconds", F.col("place") + 1).alias("end")
    )
    across_days = daily_times.select(
        "item",
        "day",
        "last",
        F.lead("first").over(Window.partitionBy("item").orderBy("day")),
    )
    intervals = within_days.union(across_days).filter(F.col("end").isNotNull())
    return intervals.withColumn("gap_seconds", F.col("end") - F.col("start"))


def forward_fill(readings: DataFrame) -> DataFrame:
    """Fill each timestamped current row with its item's last non-null value, regardless of age, and its timestamp."""
    rows = get_timestamped_current_rows(readings).select(
        "item", day().alias("day"), "reading_time", "reading_value"
    )
    observation = F.when(
        F.col("reading_value").isNotNull(), F.struct("reading_value", "reading_time")
    )
    last_observation = F.coalesce(observation, F.col("last_known"))
    return carry_forward(
        rows, "item", "day", "reading_time", observation, "last_known"
    ).select(
        "item",
        "reading_time",
        last_observation["reading_value"].alias("filled_value"),
        last_observation["reading_time"].alias("value_time"),
    )


def constant_stretches(
    readings: DataFrame, min_rows: int = 10, max_gap_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Find each item's constant-value runs of at least ``min_rows`` rows with no gap over ``max_gap_seconds``.

    Runs are first detected within each day. Only a day's first and last runs can cross midnight, so only those are
    grouped with the item's other days for merging; every other run gets its own group.
    """
    start = F.col("start")
    previous_end = F.col("previous_end")
    is_within_max_gap = start - previous_end <= max_gap_seconds
    has_min_rows = F.col("n_rows") >= min_rows

    rows = get_timestamped_current_rows(readings).select(
        "item", day().alias("day"), second().alias("start"), "reading_value"
    )
    day_window = Window.partitionBy("item", "day").orderBy("start")
    is_boundary = (
        F.lag(start).over(day_window).isNull() | F.lead(start).over(day_window).isNull()
    )
    single_row_runs = repartition_by_size(rows, "item", "day").withColumns(
        {"end": start, "n_rows": F.lit(1), "is_edge": is_boundary}
    )
    daily_runs = _merge_adjacent_runs(single_row_runs, "day", is_within_max_gap).filter(
        F.col("is_edge") | has_min_rows
    )

    crosses_midnight = period_index(previous_end, DAY) < period_index(start, DAY)
    grouped = daily_runs.withColumn("group", F.when(~F.col("is_edge"), start))
    runs = _merge_adjacent_runs(grouped, "group", is_within_max_gap & crosses_midnight)
    return runs.filter(F.col("reading_value").isNotNull() & has_min_rows).select(
        "item",
        from_epoch_seconds(start).alias("stretch_start"),
        from_epoch_seconds(F.col("end")).alias("stretch_end"),
        "reading_value",
        "n_rows",
    )


def _merge_adjacent_runs(
    runs: DataFrame, partition_column: str, is_adjacent: Column
) -> DataFrame:
    """Merge consecutive runs with the same value where ``is_adjacent`` holds, per item and ``partition_column``."""
    window = Window.partitionBy("item", partition_column).orderBy("start")
    lag_columns = {
        "previous_end": F.lag("end").over(window),
        "previous_value": F.lag("reading_value").over(window),
    }
    is_run_start = ~F.coalesce(
        is_adjacent & (F.col("reading_value") == F.col("previous_value")), F.lit(False)
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = runs.withColumns(lag_columns).withColumn(
        "stretch", F.count_if(is_run_start).over(cumulative_window)
    )
    return numbered.groupBy("item", partition_column, "stretch", "reading_value").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("n_rows").alias("n_rows"),
        F.bool_or("is_edge").alias("is_edge"),
    )

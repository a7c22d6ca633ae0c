"""Approximate aggregations using mergeable sketches. Each scans the data once and shuffles only the sketches."""

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.times import month_columns
from gaugelake.functions.values import to_number
from gaugelake.schema import KEY_COLUMNS, MONTH_COLUMNS
from gaugelake.workspace import checkpoint

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
DISTINCT_COUNT_COLUMNS = {
    "approx_keys": KEY_COLUMNS,
    "approx_times": ("reading_time",),
    "approx_items": ("item",),
}


def estimate_value_quantiles(readings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate each item's p05, p50 and p95 as observed values, with relative rank error at most ``1 / accuracy``."""
    numeric_values = readings.select(
        "item", to_number(F.col("reading_value")).alias("number")
    )
    estimates = F.percentile_approx("number", list(QUANTILES.values()), accuracy)
    quantile_columns = (
        estimates[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return (
        numeric_values.groupBy("item")
        .agg(F.count("number").alias("n_values"), *quantile_columns)
        .filter(F.col("n_values") > 0)
    )


def estimate_distinct_counts(df: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Estimate distinct keys, timestamps and items per month, per year and overall (``all``), with about 0.8% error.

    Rows are aggregated only into monthly HyperLogLog sketches, which are then merged for the longer periods.
    """
    sketches = (
        F.hll_sketch_agg(F.xxhash64(*columns), log2_registers).alias(name)
        for name, columns in DISTINCT_COUNT_COLUMNS.items()
    )
    timestamped = df.filter(F.col("reading_time").isNotNull())
    monthly_sketches = timestamped.groupBy(*month_columns()).agg(
        F.count("*").alias("n_rows"), *sketches
    )
    periods = F.array(
        F.format_string("%04d-%02d", *MONTH_COLUMNS),
        F.format_string("%04d", MONTH_COLUMNS[0]),
        F.lit("all"),
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in DISTINCT_COUNT_COLUMNS
    )
    grouped = monthly_sketches.withColumn("period", F.explode(periods)).groupBy(
        "period"
    )
    return grouped.agg(F.sum("n_rows").alias("n_rows"), *estimates)


def find_frequent_values(readings: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return all values with a relative frequency of at least ``min_support``, and none below half that threshold.

    Each task keeps a Misra-Gries summary with ``4 / min_support`` counters. The merged counts underestimate the true
    relative frequencies by at most ``min_support / 4``, regardless of the data or its order.
    """
    n_counters = math.ceil(4 / min_support)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_counts, n_values = [], 0
        for batch in batches:
            n_values += batch.num_rows
            partial_counts.append(
                pa.table(
                    batch.column(0).value_counts().flatten(), ["reading_value", "n"]
                )
            )
            if sum(map(len, partial_counts)) > 32 * n_counters:
                partial_counts = [_merge_counters(partial_counts, n_counters)]
        if partial_counts:
            summary = _merge_counters(partial_counts, n_counters)
            yield from summary.to_batches()
            yield pa.RecordBatch.from_pylist([{"n": n_values}], summary.schema)

    value = F.col("reading_value")
    count = F.col("approx_count")
    summaries = (
        readings.select(value)
        .filter(value.isNotNull())
        .mapInArrow(summarize_partition, "reading_value string, n long")
    )
    counts = checkpoint(summaries.groupBy(value).agg(F.sum("n").alias("approx_count")))
    n_values = counts.filter(value.isNull()).agg(F.sum(count)).scalar()
    return counts.filter(value.isNotNull() & (count >= 0.7 * min_support * n_values))


def _merge_counters(tables: list[pa.Table], n_counters: int) -> pa.Table:
    """Sum the counters by value, then decrement them all until at most ``n_counters`` remain positive."""
    totals = (
        pa.concat_tables(tables)
        .group_by("reading_value", use_threads=False)
        .aggregate([("n", "sum")])
    )
    counts = totals["n_sum"]
    threshold = counts.sort("descending")[n_counters] if len(counts) > n_counters else 0
    decremented = pa.table(
        {"reading_value": totals["reading_value"], "n": pc.subtract(counts, threshold)}
    )
    return decremented.filter(pc.greater(counts, threshold))

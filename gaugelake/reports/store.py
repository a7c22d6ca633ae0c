"""Reports on a store's contents and data quality. Every report takes readings in the store's schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.items import is_spacer
from gaugelake.functions.times import (
    DAY,
    epoch_seconds,
    month_columns,
    parse_load_timestamp,
)
from gaugelake.functions.values import is_numeric
from gaugelake.operators.merge import hour_slot, union_stored_and_new
from gaugelake.operators.sizing import n_tasks
from gaugelake.schema import KEY_COLUMNS, MONTH_COLUMNS


def time_span_aggs() -> list[Column]:
    return [
        F.min("reading_time").alias("first_time"),
        F.max("reading_time").alias("last_time"),
    ]


def has_conflicting_values() -> Column:
    """Return an aggregate that is true if a group has more than one distinct value, treating null as a value."""
    n_values = F.count("reading_value")
    return (n_values > 0) & (
        (n_values < F.count("*")) | (F.min("reading_value") != F.max("reading_value"))
    )


def summarize_months(readings: DataFrame) -> DataFrame:
    """Return each month's row, item, value and source file counts, time span and latest load timestamp."""
    source_stats = readings.groupBy(
        *MONTH_COLUMNS, "item", "source_file", "created_at"
    ).agg(
        F.count("*").alias("n_rows"),
        F.count("reading_value").alias("n_values"),
        *time_span_aggs(),
    )
    return source_stats.groupBy(*MONTH_COLUMNS).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count_distinct("item").alias("n_items"),
        F.sum("n_values").alias("n_values"),
        F.count_distinct("source_file").alias("n_files"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.max("created_at").alias("last_created_at"),
    )


def count_monthly_item_readings(readings: DataFrame) -> DataFrame:
    """Count readings and non-null values per item and month."""
    counts = (
        F.count("*").alias("n_readings"),
        F.count("reading_value").alias("n_values"),
    )
    return readings.groupBy(*MONTH_COLUMNS, "item").agg(*counts)


def audit_store(readings: DataFrame) -> DataFrame:
    """Count duplicate and conflicting keys, null and non-numeric values, and spacer rows per month."""
    value = F.col("reading_value")
    n_rows = F.col("n_rows")
    key_stats = readings.groupBy(*KEY_COLUMNS).agg(
        F.count("*").alias("n_rows"),
        has_conflicting_values().alias("is_conflicting"),
        F.count_if(value.isNull()).alias("n_null_values"),
        F.count_if(~is_numeric(value)).alias("n_non_numeric"),
    )
    return key_stats.groupBy(*month_columns()).agg(
        F.sum(n_rows).alias("n_rows"),
        F.count("*").alias("n_keys"),
        F.count_if(n_rows > 1).alias("n_repeated_keys"),
        F.count_if("is_conflicting").alias("n_conflicting_keys"),
        F.sum("n_null_values").alias("n_null_values"),
        F.sum("n_non_numeric").alias("n_non_numeric"),
        F.sum(F.when(is_spacer(F.col("item")), n_rows).otherwise(0)).alias(
            "n_spacer_rows"
        ),
    )


def compute_load_lateness(readings: DataFrame, late_after: int = DAY) -> DataFrame:
    """Return the ingestion lag in seconds and counts of late and future-dated rows per source file and load time."""
    lag = F.col("lag")
    load_time = parse_load_timestamp(F.col("created_at"))
    lags = readings.withColumn(
        "lag", epoch_seconds(load_time) - epoch_seconds(F.col("reading_time"))
    )
    return lags.groupBy("source_file", "created_at").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(*month_columns()).alias("n_months"),
        F.min(lag).alias("min_lag"),
        F.max(lag).alias("max_lag"),
        F.count_if(lag > late_after).alias("n_late"),
        F.count_if(lag < 0).alias("n_future"),
    )


def compare_stores(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count, per month, the keys in two store snapshots and the common keys whose value or source file changed.

    A store has one row per key, so map-side aggregation would not reduce the shuffle. Rows are instead shuffled
    unaggregated, partitioned by item and hour so that they compress well.
    """
    combined = union_stored_and_new(before, after)
    if min_partitions := n_tasks(combined):
        n_partitions = max(
            min_partitions,
            int(combined.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        partitioned = combined.repartition(n_partitions, hour_slot())
    else:
        partitioned = combined.repartition(hour_slot())
    row = F.struct("reading_value", "source_file")
    is_after = F.col("is_new")
    snapshot_aggs = (
        F.max(F.when(~is_after, row)).alias("old"),
        F.max(F.when(is_after, row)).alias("new"),
    )
    old, new = F.col("old"), F.col("new")

    def count_changed(field: str) -> Column:
        return F.count_if(
            old.isNotNull() & new.isNotNull() & ~old[field].eqNullSafe(new[field])
        )

    return (
        partitioned.groupBy(*KEY_COLUMNS, hour_slot())
        .agg(*snapshot_aggs)
        .groupBy(*month_columns())
        .agg(
            F.count(old).alias("n_before"),
            F.count(new).alias("n_after"),
            count_changed("reading_value").alias("n_value_changed"),
            count_changed("source_file").alias("n_source_changed"),
        )
    )


def summarize_retention(retained: DataFrame, archived: DataFrame) -> DataFrame:
    """Return each month's retained and archived row counts and its earliest retained timestamp."""
    is_retained = F.col("is_new")
    return (
        union_stored_and_new(archived, retained)
        .groupBy(*MONTH_COLUMNS)
        .agg(
            F.count_if(is_retained).alias("n_kept"),
            F.count_if(~is_retained).alias("n_archived"),
            F.min(F.when(is_retained, F.col("reading_time"))).alias("first_kept"),
        )
    )

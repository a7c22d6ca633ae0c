"""Load staged rows: exports already in long format, with an unparsed ``time_text`` and input order in ``seq_no``."""

from collections import Counter

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from gaugelake.functions.times import month_columns, parse_time
from gaugelake.operators.merge import (
    PARTITIONED_KEY,
    deduplicate,
    input_order,
    merge_latest,
    merge_order,
    union_stored_and_new,
)
from gaugelake.operators.months import in_months, collect_months, with_month
from gaugelake.schema import MONTH_COLUMNS, READING_COLUMNS
from gaugelake.sources.side_table import SideTable
from gaugelake.sources.store import ReadingStore


def _has_invalid_time() -> Column:
    return F.col("time_text").isNotNull() & parse_time(F.col("time_text")).isNull()


def parse_staged(staged_df: DataFrame) -> DataFrame:
    """Parse ``time_text`` into ``reading_time``, keeping rows whose timestamp is null or valid."""
    return (
        staged_df.filter(~_has_invalid_time())
        .withColumn("reading_time", parse_time(F.col("time_text")))
        .drop("time_text")
    )


def parse_timestamped_rows(staged_df: DataFrame) -> DataFrame:
    """Parse ``time_text`` into ``reading_time``, keeping only rows with a valid, non-null timestamp."""
    parsed_df = staged_df.withColumn(
        "reading_time", parse_time(F.col("time_text"))
    ).drop("time_text")
    return parsed_df.filter(F.col("reading_time").isNotNull())


def validate_staged(
    staged_df: DataFrame, rejects: SideTable = SideTable()
) -> DataFrame:
    """Add rows with an invalid timestamp to ``rejects``, and parse the rest with ``parse_staged``."""
    rejects.add(staged_df.filter(_has_invalid_time()), "rows with an invalid time")
    return parse_staged(staged_df)


def normalize(parsed_df: DataFrame, keep: str = "first") -> DataFrame:
    """Deduplicate parsed rows by time and item, keeping the ``first`` or ``last``, and select the store's columns."""
    return deduplicate(parsed_df, keep).select(*READING_COLUMNS, *month_columns())


def merge_into_store(parsed_df: DataFrame, store: ReadingStore) -> None:
    """Upsert parsed rows with their own load timestamps, and deduplicate every month partition of the store."""
    store.recover()
    store.upsert(parsed_df, input_order("seq_no"), months=store.months())


def get_state_as_of(
    stored_df: DataFrame, parsed_df: DataFrame, cutoff: str
) -> DataFrame:
    """Reconstruct the store's state from the stored and parsed rows loaded strictly before ``cutoff``."""
    is_before_cutoff = F.col("created_at") < cutoff
    return merge_latest(
        stored_df.filter(is_before_cutoff),
        parsed_df.filter(is_before_cutoff),
        input_order("seq_no"),
    ).select(*READING_COLUMNS)


def upsert_with_counts(parsed_df: DataFrame, store: ReadingStore) -> DataFrame:
    """Upsert the first parsed row per key, and return per-month merge metrics with row counts before and after.

    The merge metrics are collected by an ``Observation`` during the write, so they need no extra shuffle.
    """
    store.recover()
    months = sorted(collect_months(parsed_df), key=repr)
    observation = Observation()
    is_new = F.col("is_new")
    n_duplicates = F.col("n_rivals")
    outcomes = {
        "n_inserted": is_new & (n_duplicates == 0),
        "n_replaced": is_new & (n_duplicates > 0),
        "n_stale": ~is_new & F.col("has_new"),
    }
    monthly_aggs = [
        F.array(*(F.count_if(in_months([month]) & flag) for flag in outcomes.values()))
        for month in months
    ]

    def merge(stored_df: DataFrame) -> DataFrame:
        partitioned_df = with_month(
            union_stored_and_new(stored_df, deduplicate(parsed_df))
        ).repartitionByRange(*PARTITIONED_KEY)
        rank_window = Window.partitionBy(*PARTITIONED_KEY).orderBy(*merge_order())
        key_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        key_stats = {
            "n_rivals": F.count("*").over(key_window) - 1,
            "has_new": F.max(is_new).over(key_window),
        }
        latest_df = partitioned_df.withColumns(
            key_stats | {"_rank": F.row_number().over(rank_window)}
        ).filter("_rank = 1")
        return latest_df.observe(observation, F.array(*monthly_aggs).alias("counts"))

    def count_rows_by_month() -> Counter:
        return Counter(
            {
                (year, month): n
                for year, month, n in store.read()
                .groupBy(*MONTH_COLUMNS)
                .count()
                .collect()
            }
        )

    counts_before, metrics = count_rows_by_month(), {}
    if months:
        store.update(months, merge)
        metrics = dict(zip(months, observation.get["counts"]))
    counts = [
        (
            *month,
            month in metrics,
            counts_before[month],
            *metrics.get(month, (0, 0, 0)),
            n,
        )
        for month, n in count_rows_by_month().items()
    ]
    counts_ddl = ", ".join(
        f"{name} long" for name in ("n_before", *outcomes, "n_after")
    )
    return store.spark.createDataFrame(
        counts, f"reading_year int, reading_month int, touched boolean, {counts_ddl}"
    )

"""Maintenance jobs for a store and its derived tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.functions.times import month_columns, time_literal
from gaugelake.functions.values import numeric_aggregates, to_number
from gaugelake.operators.merge import current_rows
from gaugelake.operators.months import in_months, collect_months
from gaugelake.plans.export import export_wide
from gaugelake.schema import KEY_COLUMNS, MONTH_COLUMNS, READING_COLUMNS
from gaugelake.sources.location import PathLike
from gaugelake.sources.monthly_table import MonthlyTable
from gaugelake.sources.side_table import SideTable
from gaugelake.sources.store import ReadingStore
from gaugelake.workspace import ScratchFolder

ITEM_DAY_KEY = ["item", "reading_date"]
SUMMARY_COLUMNS = """
    item string, reading_date date, n_rows long, n_numeric long, min_value double, max_value double, mean_value double
"""


def archive_expired_readings(
    store: ReadingStore, archive: ReadingStore, cutoff: datetime
) -> None:
    """Move readings older than ``cutoff`` to an archive store on the same file system.

    Fully expired month partitions are moved as files without being read; only the cutoff month is rewritten. If the job
    is interrupted, rerun it with the same cutoff: no row is lost or archived twice.
    """
    if archive.folder == store.folder or not archive.folder.shares_file_system(
        store.folder
    ):
        raise ValueError(
            "The archive must be another folder on the store's file system"
        )
    if store.months() and archive.months() and archive.value_type != store.value_type:
        raise ValueError(
            f"The archive holds {archive.value_type} values, and the store {store.value_type}"
        )
    store.recover()
    archive.recover()
    cutoff_month = (cutoff.year, cutoff.month)
    expired_months = [
        month for month in store.months() if None not in month and month < cutoff_month
    ]

    cutoff_month_df = store.read([cutoff_month])
    is_expired = F.col("reading_time") < time_literal(cutoff)
    n_expired, n_retained = cutoff_month_df.agg(
        F.count_if(is_expired), F.count_if(~is_expired)
    ).first()
    if n_expired and n_retained:
        store.move_rows(cutoff_month, cutoff, archive)
    elif n_expired:
        expired_months.append(cutoff_month)

    partition_dirs = store.months()
    for month in expired_months:
        partition_dirs[month].move_files_into(archive.month_folder(*month))


def run_maintenance(
    store: ReadingStore, archive: ReadingStore, cutoff: datetime, export_dir: PathLike
) -> None:
    """Compact a store of any value type, archive readings older than ``cutoff``, and export the rest."""
    store.compact()
    archive_expired_readings(store, archive, cutoff)
    # Compaction leaves one row per key, so the export can skip hot key detection.
    export_wide(store.read(), export_dir, hot_key_rows=None)


def convert_to_numeric_store(
    readings: DataFrame, store_dir: PathLike, rejects: SideTable = SideTable()
) -> ReadingStore:
    """Write the current rows to a new store of doubles. Rows with non-numeric values go to ``rejects`` unchanged."""
    store = ReadingStore(readings.sparkSession, store_dir, value_type="double")
    value = F.col("reading_value")
    numeric_value = F.col("reading_number")
    with ScratchFolder(store.spark) as scratch:
        current_df = scratch.table(
            current_rows(readings.select(*READING_COLUMNS)).withColumn(
                "reading_number", to_number(value)
            )
        )
        is_non_numeric = value.isNotNull() & numeric_value.isNull()
        rejects.add(
            current_df.filter(is_non_numeric).select(
                *READING_COLUMNS, *month_columns()
            ),
            "values that aren't numbers",
        )
        store.create(
            current_df.filter(~is_non_numeric).withColumn(
                "reading_value", numeric_value
            )
        )
    return store


class DailySummary(MonthlyTable):
    """Counts and value statistics per item and day, refreshed incrementally from a store."""

    def __init__(self, spark: SparkSession, path: PathLike):
        super().__init__(spark, path, SUMMARY_COLUMNS, sort_by=("reading_date", "item"))

    def build(self, readings: DataFrame) -> None:
        """Create the summary from ``readings``, which must have one row per key."""
        self.create(_aggregate_daily(_with_reading_date(readings)))

    def refresh(self, readings: DataFrame, batch: DataFrame) -> None:
        """Recompute the (item, day) groups affected by ``batch``, using the store's ``readings`` after the load.

        A minimum can't be updated without the day's other values, so these groups are recomputed in full. Only the
        affected month partitions are read and rewritten.
        """
        self.recover()
        with ScratchFolder(self.spark) as scratch:
            affected_keys = scratch.table(
                _with_reading_date(batch.select(*KEY_COLUMNS))
                .select(*ITEM_DAY_KEY)
                .distinct()
            )
            months = collect_months(affected_keys, "reading_date")
            updated_df = _aggregate_daily(
                _with_reading_date(readings.filter(in_months(months))).join(
                    affected_keys, ITEM_DAY_KEY, "left_semi"
                )
            )
            self.rewrite_months(
                self.read(months)
                .drop(*MONTH_COLUMNS)
                .join(affected_keys, ITEM_DAY_KEY, "left_anti")
                .unionByName(updated_df)
            )


def _with_reading_date(readings: DataFrame) -> DataFrame:
    return readings.filter(F.col("reading_time").isNotNull()).withColumn(
        "reading_date", F.to_date("reading_time")
    )


def _aggregate_daily(readings: DataFrame) -> DataFrame:
    parsed_df = readings.withColumn("reading_number", to_number(F.col("reading_value")))
    return parsed_df.groupBy(*ITEM_DAY_KEY).agg(
        F.count("*").alias("n_rows"), *numeric_aggregates()
    )

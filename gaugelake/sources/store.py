"""The reading store: one row per timestamp and item, partitioned by year and month."""

import hashlib
from collections.abc import Callable, Collection, Sequence
from datetime import datetime, timedelta
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from gaugelake.functions.times import time_literal
from gaugelake.functions.values import try_cast_value
from gaugelake.operators.hot_keys import hot_keys
from gaugelake.operators.merge import (
    latest_first_order,
    current_rows,
    merge_for_write,
    deduplicate_for_write,
    deduplicate_batch,
)
from gaugelake.operators.months import cluster_by_month, collect_months
from gaugelake.operators.sizing import sized_partitions
from gaugelake.schema import KEY_COLUMNS, MONTH_COLUMNS, READING_COLUMNS, Month
from gaugelake.sources.location import Location, OwnedFolder, PathLike
from gaugelake.sources.monthly_table import (
    SUCCESS_MARKER,
    PUBLISHED_MARKER,
    MonthlyTable,
)
from gaugelake.sources.side_table import SideTable
from gaugelake.workspace import ScratchFolder

COLUMNS = "reading_time timestamp_ntz, item string, reading_value {}, source_file string, created_at string"

# On disk, the store's columns are Time, Item, Value, source_file, created_at, year and month.
PHYSICAL_COLUMN_NAMES = {
    "reading_time": "Time",
    "item": "Item",
    "reading_value": "Value",
}


class ReadingStore(MonthlyTable):
    """A Parquet table of readings. Each key belongs to one month, so an upsert only rewrites the affected partitions.

    The data files are the source of truth for the schema. They determine the value type, and any extra columns they
    contain are preserved by every rewrite, although ``read`` returns only the declared ones.

    Args:
        value_type: The Spark type of a new store's values. The default preserves each cell's raw text.
        extra_columns: DDL for additional columns that this writer stores after the standard ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike,
        value_type: str | None = None,
        extra_columns: Sequence[str] = (),
    ):
        super().__init__(
            spark,
            path,
            ", ".join([COLUMNS, *extra_columns]),
            sort_by=KEY_COLUMNS,
            file_names=PHYSICAL_COLUMN_NAMES,
        )
        self._declared_type = value_type and DataType.fromDDL(value_type).simpleString()
        self._found_type = None

    @property
    def value_type(self) -> str:
        """The type of the stored values. Raises ``ValueError`` if it conflicts with the declared type."""
        if not self._found_type:
            fields = self._file_schema(self.months().values(), n_files=1)
            self._found_type = next(
                (
                    field.dataType.simpleString()
                    for field in fields
                    if field.name == "Value"
                ),
                None,
            )
        if self._found_type and self._declared_type not in (None, self._found_type):
            raise ValueError(
                f"{self.folder} holds {self._found_type} values, not {self._declared_type}"
            )
        return self._found_type or self._declared_type or "string"

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self._columns.format(self.value_type))

    def read_range(self, start: datetime, end: datetime) -> DataFrame:
        """Read the rows from ``start`` (inclusive) to ``end`` (exclusive), pruning partitions outside that range."""
        inclusive_end = end - timedelta(microseconds=1)
        first_month = (start.year, start.month)
        last_month = (inclusive_end.year, inclusive_end.month)
        months_in_range = [
            month
            for month in self.months()
            if None not in month and first_month <= month <= last_month
        ]
        time = F.col("reading_time")
        return self.read(months_in_range).filter(
            (time >= time_literal(start)) & (time < time_literal(end))
        )

    def upsert(
        self,
        df: DataFrame,
        tie_breakers: Sequence[Column] = (),
        months: Collection[Month] | None = None,
        misfits: SideTable = SideTable(),
    ) -> None:
        """Upsert ``df``, keeping the row from the latest load for each key. The operation is idempotent.

        Args:
            tie_breakers: Ordering for rows with equal load timestamps; see ``merge_latest``.
            months: The partitions to rewrite. Must include every existing partition that ``df`` affects; by default
                they are computed with an extra scan of ``df``.
            misfits: Quarantine table for deduplicated rows whose value cannot be cast to the store's type. These
                rows do not modify the store.
        """
        months = collect_months(df) if months is None else months
        updates_df, value = deduplicate_batch(df, tie_breakers), F.col("reading_value")
        with ScratchFolder(self.spark) as scratch:
            if dict(df.dtypes)["reading_value"] != self.value_type:
                typed_df = updates_df.withColumn(
                    "_typed", try_cast_value(value.cast("string"), self.value_type)
                )
                with sized_partitions(df):
                    valid_df, invalid_df = scratch.split(
                        typed_df, value.isNull() | F.col("_typed").isNotNull()
                    )
                misfits.add(
                    invalid_df.select(*READING_COLUMNS),
                    f"values that aren't of type {self.value_type}",
                )
                updates_df = valid_df.withColumn("reading_value", F.col("_typed")).drop(
                    "_typed"
                )
            self.update(
                months,
                lambda stored_df: merge_for_write(stored_df, updates_df, tie_breakers),
            )

    def update(
        self,
        months: Collection[Month] | None,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply ``transform`` to the stored rows of ``months`` and write the result, which must be clustered by month."""
        updated_df = self._changed(months, transform)
        with sized_partitions(updated_df):
            self._write(updated_df)

    def compact(self, months: Collection[Month] | None = None) -> None:
        """Compact the given months (all by default) into a small number of sorted files with one row per key."""

        def deduplicate(stored_df: DataFrame) -> DataFrame:
            # A hot key would skew one range partition, so sample for hot keys and deduplicate first if there are any.
            df = stored_df if hot_keys(stored_df) is None else current_rows(stored_df)
            return deduplicate_for_write(df, latest_first_order())

        self._write(self._changed(months, deduplicate))

    def move_rows(
        self, month: Month, cutoff: datetime, archive: "ReadingStore"
    ) -> None:
        """Move rows older than ``cutoff`` to ``archive``, for a month that also contains later rows.

        The rows are first written to a staging directory in the archive, named after a hash of the cutoff and the
        partition's current file listing. A retry reuses that directory instead of copying the rows again, whereas
        redelivered rows are in new files and produce a different hash.
        """
        month_df = self._read_for_rewrite([month])
        is_before_cutoff = F.col("reading_time") < time_literal(cutoff)
        version = repr((cutoff, self.months()[month].children())).encode()
        owned_dir = OwnedFolder(
            archive.folder,
            prefix := f"_moving-{hashlib.sha256(version).hexdigest()[:32]}",
        )
        attempt_dirs = [
            entry
            for entry in archive.folder.children()
            if entry.name.startswith(prefix)
        ]
        staging_dir = next(
            (entry for entry in attempt_dirs if (entry / SUCCESS_MARKER).exists()),
            owned_dir.folder,
        )
        if staging_dir == owned_dir.folder:
            self._save(
                cluster_by_month(month_df.filter(is_before_cutoff)),
                staging_dir,
                "static",
            )
        for partition_dir in self._months_in(staging_dir).values():
            partition_dir.move_files_into(archive.month_folder(*month))
        self._write(cluster_by_month(month_df.filter(~is_before_cutoff)))
        (staging_dir / SUCCESS_MARKER).rename(staging_dir / PUBLISHED_MARKER)
        owned_dir.remove()

    def _changed(
        self,
        months: Collection[Month] | None,
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        self.recover()
        stored_df = self._read_for_rewrite(months)
        return transform(stored_df).select(*(f"`{name}`" for name in stored_df.columns))

    def _clustered(self, df: DataFrame) -> DataFrame:
        if (input_type := dict(df.dtypes)["reading_value"]) != self.value_type:
            raise ValueError(
                f"{self.folder} takes {self.value_type} values, not {input_type}"
            )
        self._found_type = input_type
        return super()._clustered(df)

    def _file_schema(
        self, partition_dirs: Collection[Location], n_files: int | None = None
    ) -> StructType:
        """Merge the schemas of each partition's first file. A partition's files are written together and share a schema."""
        files = [
            *islice(
                filter(None, (folder.first_data_file() for folder in partition_dirs)),
                n_files,
            )
        ]
        return (
            self._reader().option("mergeSchema", True).parquet(*map(str, files)).schema
            if files
            else StructType()
        )

    def _full_schema(self, partition_dirs: Collection[Location]) -> StructType:
        declared_schema = self.schema
        known_names = {
            name.lower() for name in (*declared_schema.names, *self._on_disk.values())
        }
        extra_fields = [
            field
            for field in self._file_schema(partition_dirs)
            if field.name.lower() not in known_names
        ]
        return StructType([*declared_schema, *extra_fields])

    def _read_for_rewrite(self, months: Collection[Month] | None) -> DataFrame:
        """Read all columns of the given months, failing the job on rows that would cause data loss in a rewrite.

        Files from another table would be read as nulls and lost in the merge. A row in the wrong partition would cause
        its correct partition to be overwritten.
        """
        partition_dirs = [
            folder
            for month, folder in self.months().items()
            if months is None or month in months
        ]
        time, (year, month) = F.col("reading_time"), map(F.col, MONTH_COLUMNS)
        is_valid = (
            F.col("item").isNotNull()
            & year.eqNullSafe(F.year(time))
            & month.eqNullSafe(F.month(time))
        )
        validation_error = F.raise_error(
            f"{self.folder} holds rows without an item, or in the folder of another month"
        )
        stored_df = self._read(months, self._full_schema(partition_dirs))
        return stored_df.withColumn(
            "item", F.when(is_valid, F.col("item")).otherwise(validation_error)
        )

"""A Parquet table partitioned by ``year=Y/month=M`` with crash-safe partition overwrites. Assumes a single writer.

An overwrite writes each row once. Spark writes the new partitions to a staging directory and adds a success marker. It
then commits each partition by deleting the old directory and renaming the new one into place. If the job crashes during
the commit, the remaining partitions stay in the staging directory, which acts as a write-ahead log: readers load those
partitions from it, and the next writer commits them. A staging directory without the marker is never read.
"""

import logging
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from gaugelake.operators.months import cluster_by_month
from gaugelake.operators.sizing import scan_with_sized_partitions, sized_partitions
from gaugelake.schema import MONTH_COLUMNS, Month
from gaugelake.sources.location import Location, PathLike

log = logging.getLogger(__name__)

PARTITION_COLUMN_NAMES = dict(zip(MONTH_COLUMNS, ("year", "month")))

# Spark's names for the null partition, staging directories and the success marker.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
STAGING_PREFIX = ".spark-staging-"
SUCCESS_MARKER = "_SUCCESS"

PUBLISHED_MARKER = "_published"
MONTHS_LOST_MARKER = "_months-lost"


class MonthlyTable:
    """A table partitioned by the month of the first ``sort_by`` column and sorted by ``sort_by`` within each file.

    Args:
        columns: The data columns, as DDL. Reading adds ``reading_year`` and ``reading_month``.
        file_names: Mapping from logical column names to their physical names in the Parquet files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike,
        columns: str,
        sort_by: Sequence[str],
        file_names: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = Location.of(path)
        self.sort_by = tuple(sort_by)
        self._columns = columns
        self._on_disk = dict(file_names or {}) | PARTITION_COLUMN_NAMES

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self._columns)

    def months(self) -> dict[Month, Location]:
        """Return each month's partition directory. A missing or empty table has none; unexpected entries raise an error."""
        return {
            month: folder
            for partitions in self._months_by_root().values()
            for month, folder in partitions.items()
        }

    def month_folder(self, year: int | None, month: int | None) -> Location:
        return (
            self.folder
            / f"year={year or NULL_PARTITION}/month={month or NULL_PARTITION}"
        )

    def read(self, months: Collection[Month] | None = None) -> DataFrame:
        """Read the whole table, or only ``months`` without listing the files of other partitions.

        After an interrupted overwrite, this returns either the old or the new table state, never a mix of the two.
        Corrupt or missing files fail the job regardless of the session configuration.
        """
        return self._read(months, self.schema)

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``. The table must not already exist."""
        if self.months():
            raise FileExistsError(f"{self.folder} already holds a table")
        with sized_partitions(df):
            self._write(self._clustered(df))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table directory with ``df``, which must not read from that directory."""
        if self.folder.exists() and any(map(self.folder.holds, df.inputFiles())):
            raise ValueError(
                f"Replacing {self.folder} would destroy the rows being read from it"
            )
        with sized_partitions(df):
            self._save(self._clustered(df), self.folder, "static")

    def rewrite_months(self, df: DataFrame) -> None:
        """Overwrite the month partitions present in ``df``, which may read from this table.

        Call ``recover`` before reading the input rows.
        """
        self._write(self._clustered(df))

    def recover(self) -> None:
        """Complete any overwrite that was interrupted during its commit."""
        for staging_dir in self._unpublished():
            log.warning(
                "Finishing the stopped write in %s, which is not needed afterwards",
                staging_dir,
            )
            staged = self._months_in(staging_dir)
            existing = self._months_in(self.folder)
            for month in staged.keys() - existing.keys():
                staged.pop(month).rename(self.month_folder(*month))
            # Existing partitions can only be replaced by a Spark overwrite, so these rows are copied.
            if staged:
                schema = self._full_schema(staged.values())
                staged_df = self._scan(staging_dir, staged.values(), schema)
                self._save(staged_df, self.folder, "dynamic")
            (staging_dir / SUCCESS_MARKER).rename(staging_dir / PUBLISHED_MARKER)

    def _full_schema(self, partition_dirs: Collection[Location]) -> StructType:
        """Return the schema to preserve when rewriting the given partitions."""
        return self.schema

    def _clustered(self, df: DataFrame) -> DataFrame:
        return cluster_by_month(df.select(*self.schema.names), self.sort_by[0])

    def _unpublished(self) -> list[Location]:
        entries = self.folder.children()
        if loss_markers := [
            entry for entry in entries if entry.name.startswith(MONTHS_LOST_MARKER)
        ]:
            raise OSError(
                f"A failed write has lost months. Remove {loss_markers[0]} and load them again"
            )
        return [
            entry
            for entry in entries
            if entry.name.startswith(STAGING_PREFIX)
            and (entry / SUCCESS_MARKER).exists()
        ]

    def _months_by_root(self) -> dict[Location, dict[Month, Location]]:
        """Group the partitions to read by root. Uncommitted staging directories take precedence over the table directory."""
        by_root, seen_months = {}, set()
        for root in [*self._unpublished(), self.folder]:
            by_root[root] = {
                month: folder
                for month, folder in self._months_in(root).items()
                if month not in seen_months
            }
            seen_months.update(by_root[root])
        return by_root

    def _reader(self, session: SparkSession | None = None) -> DataFrameReader:
        return (session or self.spark).read.options(
            ignoreCorruptFiles=False, ignoreMissingFiles=False
        )

    def _read(self, months: Collection[Month] | None, schema: StructType) -> DataFrame:
        by_root, result_df = self._months_by_root(), None
        for root, partitions in by_root.items():
            selected_dirs = [
                folder
                for month, folder in partitions.items()
                if months is None or month in months
            ]
            is_full_scan = len(by_root) == 1 and 0 < len(selected_dirs) == len(
                partitions
            )
            scan_df = self._scan(
                root, [root] if is_full_scan else selected_dirs, schema
            )
            result_df = scan_df if result_df is None else result_df.union(scan_df)
        return result_df

    def _scan(
        self, root: Location, paths: Collection[Location], schema: StructType
    ) -> DataFrame:
        types = {
            field.name: field.dataType.simpleString() for field in schema
        } | dict.fromkeys(MONTH_COLUMNS, "int")
        schema_ddl = ", ".join(
            f"`{self._on_disk.get(name, name)}` {data_type}"
            for name, data_type in types.items()
        )
        options = {"basePath": str(root)} if paths else {}

        def read_parquet(session: SparkSession) -> DataFrame:
            return (
                self._reader(session)
                .schema(schema_ddl)
                .options(**options)
                .parquet(*map(str, paths))
            )

        return scan_with_sized_partitions(self.spark, read_parquet).toDF(*types)

    def _write(self, clustered_df: DataFrame) -> None:
        """Overwrite the partitions present in ``clustered_df``, which must already be clustered by month.

        If a rename fails during the commit, Spark aborts and deletes the staging directory, losing that partition.
        A marker file is then written so that the remaining partitions are not mistaken for the complete table.
        """
        if self._unpublished():
            raise RuntimeError(
                f"A stopped write to {self.folder} must be recovered first"
            )
        months_before = self._months_in(self.folder).keys()
        try:
            self._save(clustered_df, self.folder, "dynamic")
        except Exception:
            for year, month in months_before - self.months().keys():
                (self.folder / f"{MONTHS_LOST_MARKER}-{year}-{month}").touch()
            raise

    def _save(
        self, clustered_df: DataFrame, output_dir: Location, overwrite_mode: str
    ) -> None:
        (
            clustered_df.sortWithinPartitions(*MONTH_COLUMNS, *self.sort_by)
            .withColumnsRenamed(self._on_disk)
            .write.option("partitionOverwriteMode", overwrite_mode)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            .parquet(
                str(output_dir),
                "overwrite",
                partitionBy=list(PARTITION_COLUMN_NAMES.values()),
            )
        )

    def _months_in(self, root: Location) -> dict[Month, Location]:
        return {
            (year, month): month_dir
            for year, year_dir in self._numbered(root, "year")
            for month, month_dir in self._numbered(year_dir, "month")
        }

    @staticmethod
    def _numbered(
        parent_dir: Location, partition_column: str
    ) -> list[tuple[int | None, Location]]:
        partitions = []
        for entry in parent_dir.children():
            column, _, value = entry.name.partition("=")
            if column == partition_column and (
                value.isdigit() or value == NULL_PARTITION
            ):
                partitions.append((int(value) if value.isdigit() else None, entry))
            elif not entry.name.startswith(("_", ".")):
                raise ValueError(
                    f"{entry} does not belong in a table of year and month folders"
                )
        return partitions

"""Parquet sinks for streaming micro-batches. Writes are idempotent: a replayed batch overwrites only its own output."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.operators.months import in_months, collect_months, with_month
from gaugelake.schema import MONTH_COLUMNS
from gaugelake.sources.location import Location, PathLike
from gaugelake.sources.monthly_table import MonthlyTable
from gaugelake.workspace import ScratchFolder

BATCH_MARKER_PREFIX = "_batch-"


class BatchLog:
    """An append-only table with one ``batch_id=N`` partition per batch."""

    def __init__(self, spark: SparkSession, path: PathLike, columns: str):
        self.spark = spark
        self.folder = Location.of(path)
        self.columns = columns

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.parquet(str(self.folder / f"batch_id={batch_id}"), "overwrite")

    def read(self) -> DataFrame:
        paths = [str(self.folder)] if self.folder.exists() else []
        return self.spark.read.schema(f"{self.columns}, batch_id long").parquet(*paths)


class IncrementalTable(ABC):
    """A table that each batch is merged into. Only the affected month partitions are read and rewritten.

    Each row stores the ID of the last batch merged into its month, so a replayed batch isn't merged twice.
    """

    def __init__(
        self, spark: SparkSession, path: PathLike, columns: str, sort_by: Sequence[str]
    ):
        self.table = MonthlyTable(spark, path, f"{columns}, batch_id long", sort_by)

    @abstractmethod
    def fold(self, df: DataFrame) -> DataFrame:
        """Merge the existing and new rows of the affected months. Rows must stay in their month partition."""

    def write(self, df: DataFrame, batch_id: int) -> None:
        table = self.table
        time_col = self.table.sort_by[0]
        table.recover()
        with ScratchFolder(table.spark) as scratch:
            batch_df = scratch.table(
                with_month(
                    df.withColumn("batch_id", F.lit(batch_id).cast("long")), time_col
                )
            )
            months = collect_months(batch_df, time_col)
            if months := months - collect_months(
                table.read(months).filter(F.col("batch_id") == batch_id), time_col
            ):
                merged_df = self.fold(
                    table.read(months).unionByName(batch_df.filter(in_months(months)))
                )
                table.rewrite_months(
                    merged_df.withColumn("batch_id", F.lit(batch_id).cast("long"))
                )

    def read(self) -> DataFrame:
        return self.table.read().drop("batch_id", *MONTH_COLUMNS)


class DoubleBufferedTable:
    """A table that is fully overwritten by each batch.

    Batches alternate between two folders and write a marker file on completion. Readers never see a partial write,
    and a replayed batch can still read the previous batch's output.
    """

    def __init__(self, spark: SparkSession, path: PathLike, columns: str):
        self.spark = spark
        self.folder = Location.of(path)
        self.columns = columns

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.parquet(str(self._version(batch_id)), "overwrite")
        (self._version(batch_id) / f"{BATCH_MARKER_PREFIX}{batch_id}").touch()

    def read(self) -> DataFrame:
        file_names = [
            file.name for slot in (0, 1) for file in self._version(slot).children()
        ]
        committed_ids = [
            int(name.removeprefix(BATCH_MARKER_PREFIX))
            for name in file_names
            if name.startswith(BATCH_MARKER_PREFIX)
        ]
        return self.left_by(max(committed_ids, default=-1))

    def left_by(self, batch_id: int) -> DataFrame:
        """Read the table as of ``batch_id``, which must be one of the last two batches. It is empty before batch 0."""
        paths = [str(self._version(batch_id))] if batch_id >= 0 else []
        return self.spark.read.schema(self.columns).parquet(*paths)

    def _version(self, batch_id: int) -> Location:
        return self.folder / ("even", "odd")[batch_id % 2]

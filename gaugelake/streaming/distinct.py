"""Streaming deduplication of readings, regardless of how late duplicates arrive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugelake.operators.merge import union_stored_and_new
from gaugelake.plans.staged import parse_timestamped_rows
from gaugelake.schema import KEY_COLUMNS
from gaugelake.sources.location import Location, PathLike

DEDUP_COLUMNS = [*KEY_COLUMNS, "reading_value"]
COLUMNS = "reading_time timestamp_ntz, item string, reading_value string, day date, month int, batch_id long"


class DistinctReadings:
    """Deduplicates a stream of staged rows by timestamp, item and value, so corrected values are kept.

    Without a watermark, ``dropDuplicates`` would hold a second copy of this whole table as streaming state. Instead,
    each batch looks up its dates in the table itself, which is partitioned by month and sorted by day. Each batch
    writes to its own ``batch_id`` partitions, so replaying one is idempotent.
    """

    def __init__(self, spark: SparkSession, path: PathLike):
        self.spark = spark
        self.folder = Location.of(path)

    def follow(self, staged_df: DataFrame) -> DataStreamWriter:
        return (
            parse_timestamped_rows(staged_df)
            .select(*DEDUP_COLUMNS)
            .writeStream.foreachBatch(self.write)
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        dated_df = batch_df.withColumn("day", F.to_date("reading_time"))
        days = [row.day for row in dated_df.select("day").distinct().collect()]
        (
            union_stored_and_new(self._passed_before(batch_id, days), dated_df)
            .groupBy(*dated_df.columns)
            .agg(F.bool_and("is_new").alias("is_new"))
            .filter("is_new")
            .select(
                *dated_df.columns, (F.year("day") * 100 + F.month("day")).alias("month")
            )
            .hint("rebalance", "month")
            .withColumn("batch_id", F.lit(batch_id))
            .sortWithinPartitions("month", "batch_id", "day")
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(str(self.folder), "overwrite", partitionBy=["month", "batch_id"])
        )

    def read(self) -> DataFrame:
        return self._read([self.folder] if self.folder.exists() else []).select(
            *DEDUP_COLUMNS
        )

    def _passed_before(self, batch_id: int, days: list[date]) -> DataFrame:
        """Read the rows that earlier batches wrote for ``days``. Dates have low cardinality, which bounds the IN list."""
        partition_names = {f"month={day.year * 100 + day.month}" for day in days}
        stored_df = self._read(
            [
                folder
                for folder in self.folder.children()
                if folder.name in partition_names
            ]
        )
        date_literals = ", ".join(f"DATE'{day}'" for day in days) or "NULL"
        return stored_df.filter(f"day IN ({date_literals})").filter(
            F.col("batch_id") < batch_id
        )

    def _read(self, paths: list[Location]) -> DataFrame:
        options = {"basePath": str(self.folder)} if paths else {}
        return (
            self.spark.read.schema(COLUMNS).options(**options).parquet(*map(str, paths))
        )

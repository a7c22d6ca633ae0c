"""Monitoring tables updated from a stream of staged rows. ``follow`` builds the stream writer; ``read`` returns the rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugelake.functions.times import MINUTE, epoch_seconds, period_start
from gaugelake.functions.values import numeric_aggregates, to_number
from gaugelake.operators.merge import first_row_per_key
from gaugelake.plans.staged import parse_timestamped_rows
from gaugelake.schema import MONTH_COLUMNS
from gaugelake.sources.location import PathLike
from gaugelake.streaming.tables import IncrementalTable, DoubleBufferedTable


class WindowStatistics(IncrementalTable):
    """Counts and value statistics, with one row per item and event-time window."""

    def __init__(self, spark: SparkSession, path: PathLike):
        counts_ddl = "n_rows long, n_null long, n_numeric long"
        stats_ddl = "min_value double, max_value double, mean_value double"
        schema_ddl = (
            f"item string, window_start timestamp_ntz, {counts_ddl}, {stats_ddl}"
        )
        super().__init__(spark, path, schema_ddl, sort_by=("window_start", "item"))

    def follow(
        self, staged_df: DataFrame, window_seconds: int = 10 * MINUTE
    ) -> DataStreamWriter:
        value = F.col("reading_value")
        stats_df = (
            parse_timestamped_rows(staged_df)
            .withColumn("reading_number", to_number(value))
            .groupBy(
                "item",
                period_start(F.col("reading_time"), window_seconds).alias(
                    "window_start"
                ),
            )
            .agg(
                F.count("*").alias("n_rows"),
                F.count_if(value.isNull()).alias("n_null"),
                *numeric_aggregates(),
            )
        )
        return stats_df.writeStream.outputMode("update").foreachBatch(self.write)

    def fold(self, df: DataFrame) -> DataFrame:
        return first_row_per_key(df, [F.desc("batch_id")], ["item", "window_start"])


class LatestValues(DoubleBufferedTable):
    """Each item's latest non-null value, by event time and then load timestamp, and its count of non-null values."""

    def __init__(self, spark: SparkSession, path: PathLike):
        reading_ddl = "reading_time timestamp_ntz, reading_value string, source_file string, created_at string"
        super().__init__(spark, path, f"item string, {reading_ddl}, n_rows long")

    def follow(self, staged_df: DataFrame) -> DataStreamWriter:
        inverted_seq_no = F.bitwise_not("seq_no").alias("rank")
        latest = F.max(
            F.struct(
                "reading_time",
                "created_at",
                inverted_seq_no,
                "reading_value",
                "source_file",
            )
        )
        fields = (
            latest[name].alias(name)
            for name in ("reading_time", "reading_value", "source_file", "created_at")
        )
        non_null_df = parse_timestamped_rows(staged_df).filter(
            F.col("reading_value").isNotNull()
        )
        latest_df = non_null_df.groupBy("item").agg(
            *fields, F.count("*").alias("n_rows")
        )
        return latest_df.writeStream.outputMode("complete").foreachBatch(self.write)


class RecordingRuns(IncrementalTable):
    """Sessionizes each item's readings into runs of continuous recording. A late row may extend a run or merge two.

    A gap of at least ``gap_seconds`` between consecutive readings starts a new run. The stream is stateless: each batch
    is merged with the stored runs for its months. Runs are stored split at month boundaries and merged on read.
    """

    def __init__(
        self, spark: SparkSession, path: PathLike, gap_seconds: int = 15 * MINUTE
    ):
        bounds_ddl = "run_start timestamp_ntz, run_end timestamp_ntz"
        super().__init__(
            spark,
            path,
            f"item string, {bounds_ddl}, n_rows long, n_values long",
            ("run_start", "item"),
        )
        self.pause = gap_seconds

    def follow(self, staged_df: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            """Pre-aggregate by ``self.pause``-second window to avoid skew on hot items. Rows in one window share a run."""
            time = F.col("reading_time")
            day = F.to_date(time).alias("day")
            period = period_start(time, self.pause).alias("period")
            by_period = batch_df.groupBy("item", day, period)
            bounds = F.min(time).alias("run_start"), F.max(time).alias("run_end")
            partial_runs_df = by_period.agg(
                *bounds,
                F.count("*").alias("n_rows"),
                F.count("reading_value").alias("n_values"),
            )
            self.write(partial_runs_df.drop("day", "period"), batch_id)

        return parse_timestamped_rows(staged_df).writeStream.foreachBatch(process_batch)

    def fold(self, df: DataFrame) -> DataFrame:
        return self._join_up(df, ["item", *MONTH_COLUMNS])

    def read(self) -> DataFrame:
        return self._join_up(super().read(), ["item"])

    def _join_up(self, runs_df: DataFrame, group_columns: list[str]) -> DataFrame:
        window = Window.partitionBy(*group_columns).orderBy("run_start")
        max_previous_end = F.max(epoch_seconds(F.col("run_end"))).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = runs_df.withColumn(
            "is_start",
            epoch_seconds(F.col("run_start")) - max_previous_end >= self.pause,
        )
        by_run = flagged_df.withColumn(
            "run", F.count_if("is_start").over(window)
        ).groupBy(*group_columns, "run")
        bounds = F.min("run_start").alias("run_start"), F.max("run_end").alias(
            "run_end"
        )
        return by_run.agg(
            *bounds, *(F.sum(name).alias(name) for name in ("n_rows", "n_values"))
        ).drop("run")

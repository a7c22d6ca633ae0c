"""Streaming jobs that upsert into the store.

These jobs are stateless. Each stored row records its input position in an extra column, so ties on the load timestamp
resolve the same way regardless of batch boundaries. Each batch reads only the month partitions that it affects.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugelake.functions.times import format_stamp
from gaugelake.operators.merge import input_order
from gaugelake.operators.reshape import READ_ORDER_TYPE
from gaugelake.plans.load import load_files
from gaugelake.plans.staged import validate_staged
from gaugelake.settings import SKIP_FAULTS, LoadSettings
from gaugelake.sources.files import LISTING_SCHEMA, list_files
from gaugelake.sources.location import Location, PathLike
from gaugelake.sources.side_table import SideTable
from gaugelake.sources.store import ReadingStore
from gaugelake.workspace import ScratchFolder


class FileArrivalLog:
    """A log of the files discovered under a directory, exposed as a stream for ``load_arriving_files``.

    Spark's file source skips names starting with ``_`` or ``.``, so this lists the directory the same way as a batch load.
    Each path is logged only once, so move files in only when they are complete, and deliver corrections under new names.
    """

    COLUMNS = f"{LISTING_SCHEMA}, location string"

    def __init__(
        self,
        spark: SparkSession,
        input_dir: PathLike,
        log_dir: PathLike,
        max_files_per_batch: int = 10_000,
    ):
        self.spark = spark
        self.input_dir = Location.of(input_dir)
        self.log = Location.of(log_dir)
        self.max_files_per_batch = max_files_per_batch
        (self.log / "_log").touch()

    def look(self) -> None:
        """Scan the input directory and append newly discovered files to the log."""
        with ScratchFolder(self.spark) as scratch:
            logged_df = self.spark.read.schema(self.COLUMNS).parquet(str(self.log))
            files_df = list_files(self.spark, self.input_dir, recursive=True)
            if not (
                new_files_df := scratch.table(
                    files_df.join(logged_df, "file_path", "left_anti")
                )
            ).isEmpty():
                writer = new_files_df.hint("rebalance").write.option(
                    "maxRecordsPerFile", self.max_files_per_batch
                )
                writer.parquet(str(self.log), "append")

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(self.COLUMNS).options(
            maxFilesPerTrigger=1, maxFileAge="36500d"
        )
        return reader.parquet(str(self.log))


def load_arriving_files(
    files_df: DataFrame,
    store_dir: PathLike,
    quarantine_dir: PathLike,
    settings: LoadSettings = SKIP_FAULTS,
) -> DataStreamWriter:
    """Load a stream of files, using each file's arrival time as its load timestamp. Errors are quarantined per batch."""
    store = ReadingStore(
        files_df.sparkSession,
        store_dir,
        extra_columns=[f"read_order {READ_ORDER_TYPE}"],
    )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine = SideTable(quarantine_dir, f"batch-{batch_id}")
        load_files(
            batch_df, store, settings, format_stamp(F.col("modified_at")), quarantine
        )

    return files_df.writeStream.foreachBatch(load_batch)


def upsert_arriving_rows(
    staged_df: DataFrame, store_dir: PathLike, rejects_dir: PathLike
) -> DataStreamWriter:
    """Upsert a stream of staged rows. Load timestamp ties go to the lowest ``seq_no``, ahead of rows from other loads."""
    store = ReadingStore(
        staged_df.sparkSession, store_dir, extra_columns=["seq_no long"]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.upsert(
            validate_staged(batch_df, SideTable(rejects_dir, f"batch-{batch_id}")),
            input_order("seq_no"),
        )

    return staged_df.writeStream.foreachBatch(upsert_batch)

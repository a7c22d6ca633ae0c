"""A snapshot of a site's input directories, staged rows and store, saved as five Parquet tables in one directory.

The ``restore_`` functions restore a table to its original format in the shared workspace, so that a job can run against
the snapshot exactly as it runs against the site.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.functions.times import month_columns
from gaugelake.operators.sizing import scan_with_sized_partitions
from gaugelake.sources.files import write_files, write_lines
from gaugelake.sources.location import Location
from gaugelake.sources.store import ReadingStore
from gaugelake.workspace import new_folder

FILES_SCHEMA = "file_path string, modified_at timestamp_ntz, file_bytes binary"
LINES_SCHEMA = "file_path string, line_no long, line_text string"
STAGED_SCHEMA = "seq_no long, time_text string, item string, reading_value string, source_file string, created_at string"
STORED_SCHEMA = "reading_time timestamp_ntz, item string, reading_value string, source_file string, created_at string"


class Snapshot:
    """Reader for the snapshot tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def inbox(self) -> DataFrame:
        """Read the contents of the input directory, one row per file."""
        return self._read("inbox_files", FILES_SCHEMA)

    def deliveries(self) -> DataFrame:
        """Read the input directories delivered by other sites, one row per file."""
        return self._read("delivery_files", FILES_SCHEMA)

    def lines(self) -> DataFrame:
        """Read the decoded long exports, one row per line."""
        return self._read("export_lines", LINES_SCHEMA)

    def staged(self) -> DataFrame:
        """Read the staged exports, which are in long format but not yet parsed, deduplicated or merged."""
        return self._readings("staged_readings", STAGED_SCHEMA)

    def stored(self) -> DataFrame:
        """Read the stored rows, including duplicates. Year and month are always recomputed from the timestamp."""
        return self._readings("stored_readings", STORED_SCHEMA).select(
            "*", *month_columns()
        )

    def _readings(self, table: str, schema: str) -> DataFrame:
        return scan_with_sized_partitions(
            self.spark,
            lambda session: Snapshot(session, self.folder)._read(table, schema),
        )

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")


def restore_folder(files_df: DataFrame, output_dir: Location | None = None) -> Location:
    """Restore snapshot files to ``output_dir``, or to a new directory by default."""
    output_dir = output_dir or new_folder(files_df.sparkSession, "input")
    write_files(
        files_df.select(
            "file_path", F.lit(0).alias("chunk_no"), F.col("file_bytes").alias("data")
        ),
        output_dir,
    )
    return output_dir


def restore_exports(lines_df: DataFrame) -> Location:
    """Restore snapshot lines as UTF-8 files in a new directory. Gaps in the line numbers become empty lines."""
    output_dir = new_folder(lines_df.sparkSession, "input")
    write_lines(lines_df, output_dir, line_end="\r\n")
    return output_dir


def create_store(spark: SparkSession) -> ReadingStore:
    return ReadingStore(spark, new_folder(spark, "store"))


def restore_store(readings_df: DataFrame) -> ReadingStore:
    """Restore snapshot readings into a new store."""
    store = create_store(readings_df.sparkSession)
    store.create(readings_df)
    return store

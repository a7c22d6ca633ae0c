"""Intermediate results, persisted to the cluster's shared folder so that they survive executor loss."""

import tempfile
import uuid
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.session import configured
from gaugelake.sources.location import Location, OwnedFolder

# Parquet options that keep a table's size on disk close to its size in memory.
UNCOMPRESSED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}

# Parquet options for rows of up to 1 MB. Readers load thousands of rows per batch but never more than one row group,
# so small row groups bound memory use. Without compression, equally sized input splits take similar work.
LARGE_ROW_WRITE_OPTIONS = {
    **UNCOMPRESSED_WRITE_OPTIONS,
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "2",
}


def get_shared_folder(spark: SparkSession) -> Location:
    """This application's folder below ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="gaugelake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return Location.of(checkpoint_dir) / f"gaugelake-{sc.applicationId}"


def new_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique path in the shared folder."""
    return get_shared_folder(spark) / f"{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage, preserving partitioning and order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(
    df: DataFrame, folder: Location | None = None, **parquet_options: str
) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back, so that later scans benefit from column pruning."""
    path = str(folder or new_folder(df.sparkSession, "table"))
    df.write.options(**parquet_options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ScratchFolder(OwnedFolder):
    """A folder for one job's intermediate tables, removed on exit when used as a context manager."""

    def __init__(self, spark: SparkSession):
        super().__init__(get_shared_folder(spark), "scratch")

    def new_folder(self) -> Location:
        return self.folder / uuid.uuid4().hex

    def table(self, df: DataFrame, **parquet_options: str) -> DataFrame:
        return materialize(df, self.new_folder(), **parquet_options)

    def split(self, df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
        """Materialize ``df`` once, partitioned by ``condition``, and return the matching and the remaining rows."""
        spark = df.sparkSession
        path = str(self.new_folder())
        flagged_df = df.withColumn("_meets", F.when(condition, 1).otherwise(0))
        # Spark sorts by the partition column unless a task is allowed more concurrent writers than it needs.
        with configured(spark, {"spark.sql.maxConcurrentOutputFileWriters": "3"}):
            flagged_df.write.parquet(path, partitionBy="_meets")
        partitioned_df = spark.read.schema(flagged_df.schema).parquet(path)
        return partitioned_df.filter("_meets = 1").drop(
            "_meets"
        ), partitioned_df.filter("_meets = 0").drop("_meets")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

"""Size partitions so that each task gets a bounded number of readings, regardless of input size.

A reading takes a few bytes in Parquet and about 200 in a sort. Spark sizes tasks by compressed bytes, so by default
one task can get gigabytes of readings. Size estimates only affect partitioning, never results.
"""

import math
from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from statistics import fmean
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from gaugelake.session import configured
from gaugelake.sources.location import Location

TASK_BYTES_SETTING = "spark.gaugelake.readings.taskBytes"
DEFAULT_TASK_BYTES = 4 << 20
N_SAMPLED_FILES = 32
MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"

# A shuffled reading is about this many times as large as a stored one.
SHUFFLE_GROWTH = 4


def n_tasks(df: DataFrame) -> int | None:
    """Estimate the task count for the input files of ``df``, or ``None`` if they are small enough to leave to Spark."""
    files = sorted(df.inputFiles())
    if not files:
        return None
    sampled_files = files[:: math.ceil(len(files) / N_SAMPLED_FILES)]
    n_bytes = len(files) * fmean(
        Location(unquote(uri)).n_bytes() for uri in sampled_files
    )
    task_count = math.ceil(n_bytes / _get_task_bytes(df))
    return (
        max(task_count, df.sparkSession.sparkContext.defaultParallelism)
        if task_count > 2
        else None
    )


def repartition_by_size(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition ``df`` by ``columns``, scaling the partition count with the input size."""
    n_partitions = n_tasks(df)
    return (
        df.repartition(n_partitions, *columns)
        if n_partitions
        else df.repartition(*columns)
    )


def scan_with_sized_partitions(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Scan the files that ``read`` opens with a partition count scaled to their size, regardless of when the scan runs.

    A task that shuffles to more than 200 partitions buffers all that it has scanned. File splits follow the config of
    the session that opened them, so large inputs are opened in a copy of ``spark``, and no other scan is affected.
    """
    df = read(spark)
    if not (n_partitions := n_tasks(df)):
        return df
    scan_session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if not name.startswith("spark.") or spark.conf.isModifiable(name):
            scan_session.conf.set(name, value)
    scan_session.conf.set(
        MIN_PARTITIONS_SETTING,
        max(n_partitions, int(spark.conf.get(MIN_PARTITIONS_SETTING, None) or 0)),
    )
    # Bind the result to the original session: a union uses that of its left side, which is empty and never scanned.
    return df.limit(0).union(read(scan_session))


def sized_partitions(df: DataFrame) -> AbstractContextManager[None]:
    """Size scan and shuffle partitions for ``df`` for actions in this context, keeping explicit session settings."""
    spark, n_partitions = df.sparkSession, n_tasks(df)
    if not n_partitions:
        return nullcontext()
    n_shuffle_partitions = max(
        n_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    settings = {
        MIN_PARTITIONS_SETTING: n_partitions,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": n_shuffle_partitions,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLE_GROWTH
        * _get_task_bytes(df),
    }
    return configured(
        spark,
        {
            name: str(value)
            for name, value in settings.items()
            if not spark.conf.get(name, None)
        },
    )


def _get_task_bytes(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))

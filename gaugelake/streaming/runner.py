"""Helpers for starting streaming queries and replaying a static table as a stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugelake.session import configured
from gaugelake.sources.location import PathLike
from gaugelake.workspace import ScratchFolder

# State is never evicted, so keep it on disk in RocksDB and checkpoint only each batch's changes.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
BYTES_PER_PARTITION = 32 << 20


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: PathLike,
    trigger_interval: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start or resume a streaming query. Without a ``trigger_interval``, it processes all available data and stops.

    The number of state ``partitions`` is fixed on the first start and defaults to the session's shuffle partitions.
    """
    settings = {
        name: value
        for name, value in STATE_STORE_CONFIG.items()
        if spark.conf.get(name, None) is None
    }
    if partitions:
        settings["spark.sql.shuffle.partitions"] = str(partitions)
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with configured(spark, settings):
        return (
            writer.option("checkpointLocation", str(checkpoint_dir))
            .trigger(**trigger)
            .start()
        )


def replay_as_stream(
    df: DataFrame, job: Callable[[DataFrame], DataStreamWriter], n_batches: int = 3
) -> None:
    """Replay ``df`` through a streaming ``job`` in ``n_batches`` hash-partitioned micro-batches, ignoring row order.

    The query stops after each batch and resumes from its checkpoint for the next, as it would under a scheduler.
    """
    spark = df.sparkSession
    with ScratchFolder(spark) as scratch:
        pending_dir = scratch.folder / "waiting"
        source_dir = scratch.folder / "arrived"
        batch_bucket = F.pmod(F.xxhash64(*df.columns), F.lit(n_batches))
        df.withColumn("instalment", batch_bucket).write.partitionBy(
            "instalment"
        ).parquet(str(pending_dir))
        partitions = max(
            pending_dir.n_bytes() // BYTES_PER_PARTITION,
            spark.sparkContext.defaultParallelism,
        )
        batch_dirs = [
            folder
            for folder in pending_dir.children()
            if folder.name.startswith("instalment=")
        ]
        for batch_index, batch_dir in enumerate(batch_dirs):
            batch_dir.rename(source_dir / str(batch_index))
            stream_df = (
                spark.readStream.schema(df.schema)
                .option("recursiveFileLookup", True)
                .parquet(str(source_dir))
            )
            start(
                spark,
                job(stream_df),
                scratch.folder / "checkpoint",
                partitions=partitions,
            ).awaitTermination()

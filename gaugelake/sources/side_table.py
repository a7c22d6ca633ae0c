"""Quarantine tables for rows that a job rejects, so that nothing is dropped silently."""

import logging
import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gaugelake.sources.location import Location, PathLike
from gaugelake.workspace import new_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SideTable:
    """A Parquet table with one ``run=...`` partition per run.

    Attributes:
        path: The table location. Defaults to a new directory in the shared workspace.
        run: A stable ID that makes writes idempotent for a run that may be retried, such as a streaming micro-batch.
    """

    path: PathLike | None = None
    run: str | None = None

    def add(self, df: DataFrame, description: str) -> DataFrame:
        """Write ``df``, log the row count and output path, and return the rows read back from that path."""
        spark = df.sparkSession
        run_id = (
            self.run or f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        )
        run_dir = str(
            Location.of(self.path or new_folder(spark, "side-table")) / f"run={run_id}"
        )
        observation = Observation()
        df.observe(observation, F.count("*").alias("n_rows")).write.parquet(
            run_dir, "overwrite" if self.run else "error"
        )
        if n_rows := observation.get["n_rows"]:
            log.warning("Set aside %d %s in %s", n_rows, description, run_dir)
        return spark.read.schema(df.schema).parquet(run_dir)

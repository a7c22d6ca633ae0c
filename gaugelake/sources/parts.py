"""Split files into byte ranges (parts) that tasks can read in parallel."""

import io
import math
from typing import BinaryIO, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.sources.location import Location
from gaugelake.sources.raw import open_file

PART_BYTES = 32 << 20
OPEN_COST_BYTES = 16 << 10


class FileParts(NamedTuple):
    """File parts with ``start`` and ``end`` byte offsets.

    ``split`` holds the parts of multi-part files in ``n_split_tasks`` partitions. It is often None, as no file is split.
    """

    whole: DataFrame
    split: DataFrame | None = None
    n_split_tasks: int = 0


def split_into_parts(files_df: DataFrame, part_bytes: int = PART_BYTES) -> FileParts:
    """Split on-disk files into parts and repartition them evenly. Inline files are neither split nor shuffled."""
    if "file_bytes" in files_df.columns:
        return FileParts(
            files_df.withColumns({"start": F.lit(0), "end": F.length("file_bytes")})
        )

    size = F.col("size")
    is_split = F.col("size") > part_bytes
    costs = files_df.agg(
        *(
            F.sum(F.when(condition, size + OPEN_COST_BYTES))
            for condition in (~is_split, is_split)
        )
    ).first()
    n_cores = files_df.sparkSession.sparkContext.defaultParallelism
    n_whole_tasks, n_split_tasks = (
        max(math.ceil((cost or 0) / PART_BYTES), n_cores) for cost in costs
    )

    start_offsets = F.explode(
        F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)), F.lit(part_bytes))
    )
    parts_df = files_df.withColumn("start", start_offsets).withColumn(
        "end", F.least(F.col("start") + part_bytes, size)
    )
    whole_df = parts_df.filter(~is_split).repartition(n_whole_tasks)
    if costs[1] is None:
        return FileParts(whole_df)
    return FileParts(
        whole_df, parts_df.filter(is_split).repartition(n_split_tasks), n_split_tasks
    )


def open_part(part: dict) -> BinaryIO:
    """Open the entire file that contains ``part`` as a seekable binary stream."""
    return (
        io.BytesIO(part["file_bytes"])
        if "file_bytes" in part
        else open_file(Location(part["location"]))
    )

"""Clock jump detection for large exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.cells import split_cells
from gaugelake.functions.times import DAY, epoch_seconds
from gaugelake.operators.lookup import Lookup
from gaugelake.operators.ordering import carry_forward
from gaugelake.operators.reshape import validate_lines, is_body_line

LINES_PER_BUCKET = 50_000


def find_clock_jumps(
    lines_df: DataFrame,
    max_step_seconds: int = DAY,
    lines_per_bucket: int = LINES_PER_BUCKET,
) -> DataFrame:
    """Return valid lines whose timestamp repeats, goes backwards or advances by more than ``max_step_seconds``.

    Each line is compared with the previous valid line in its file.
    ``lines_df`` contains (``file_path``, ``line_no``, ``line_text``) rows, in any order.
    """
    body_df = lines_df.filter(is_body_line()).withColumn(
        "bucket", F.floor(F.col("line_no") / lines_per_bucket)
    )
    first_lines_df = body_df.groupBy("file_path").agg(
        F.min_by("line_text", "line_no").alias("first")
    )
    width_lookup = Lookup(
        first_lines_df.select(
            "file_path", F.size(split_cells(F.col("first"))).alias("width")
        ),
        ["file_path"],
    )

    reading_time = F.col("reading_time")
    validated_df = validate_lines(width_lookup.join(body_df, spread_by=F.col("bucket")))
    valid_time = F.when(F.col("fault").isNull(), reading_time).alias("reading_time")
    times_df = validated_df.select("file_path", "bucket", "line_no", valid_time)
    lagged_df = carry_forward(
        times_df, "file_path", "bucket", "line_no", reading_time, "previous_time"
    ).drop("bucket")

    step_seconds = epoch_seconds(reading_time) - epoch_seconds(F.col("previous_time"))
    jump_kind = (
        F.when(step_seconds == 0, "repeat")
        .when(step_seconds < 0, "backwards")
        .when(step_seconds > max_step_seconds, "leap")
    )
    return lagged_df.withColumns(
        {"step_seconds": step_seconds, "kind": jump_kind}
    ).filter(F.col("kind").isNotNull())

"""Order-dependent operations that never move a whole table, file or series into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.operators.sizing import repartition_by_size
from gaugelake.workspace import checkpoint


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Sort ``df`` by ``order``, which must be a total order, and assign consecutive row numbers from 1.

    Each sorted partition numbers its own rows, and then adds the sizes of the partitions before it. That table of
    offsets has one row per shuffle partition, which bounds both its window and its broadcast.
    """
    position_columns = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_df = checkpoint(df.orderBy(*order).withColumns(position_columns))
    sizes = sorted_df.groupBy("_range").agg(
        F.count("*").alias("size"), F.max("_place").alias("last_place")
    )
    offset = F.sum("size").over(Window.partitionBy(F.lit(0)).orderBy("_range")) - F.col(
        "last_place"
    )
    with_offsets = sorted_df.join(
        F.broadcast(sizes.select("_range", offset.alias("_shift"))), "_range"
    )
    return with_offsets.select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(output_column)
    )


def carry_forward(
    df: DataFrame,
    series: str,
    bucket: str,
    order: str,
    value: Column,
    output_column: str,
) -> DataFrame:
    """Add ``output_column``: the last non-null ``value`` among all preceding rows of the same ``series``.

    ``bucket`` must increase with ``order`` and split each series into chunks of bounded size; none of the three may be
    null. Values are forward-filled within each bucket, and only one row per bucket enters the series-wide window.
    """

    def previous_non_null(
        column: Column, partition_by: Sequence[str], order_by: str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.last(column, ignorenulls=True).over(window)

    # Filter nulls explicitly so Spark doesn't infer a filter on only one join side, which would prevent shuffle reuse.
    bucketed = repartition_by_size(
        df.filter(F.col(series).isNotNull() & F.col(bucket).isNotNull()), series, bucket
    )
    last_values = bucketed.groupBy(series, bucket).agg(
        F.max_by(value, F.when(value.isNotNull(), F.col(order))).alias("_end")
    )
    carryover = last_values.select(
        series,
        bucket,
        previous_non_null(F.col("_end"), [series], bucket).alias("_inherited"),
    )
    filled = bucketed.withColumn(
        output_column, previous_non_null(value, [series, bucket], order)
    )
    joined = filled.join(carryover, [series, bucket], "left")
    return joined.select(
        *df.columns, F.coalesce(output_column, "_inherited").alias(output_column)
    )

"""Exact per-item quantiles, computed without loading all of an item's values into one task.

Spark's exact ``percentile`` buffers a group's distinct values in a single task. To limit memory use, an approximate
sketch first finds lower and upper bounds for each quantile, based on its guaranteed rank error. Values are then clamped
to those bounds. The quantile is unchanged, and the exact aggregate sees only a few thousandths of the distinct values.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.operators.lookup import Lookup
from gaugelake.series.points import day

SKETCH_ACCURACY = 2000
RANK_MARGIN = 3 / SKETCH_ACCURACY


def exact_quantiles(
    points: DataFrame, number: Column, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return ``item``, ``n_points`` and each named quantile of ``number``, interpolating between adjacent values."""
    bound_probs = [
        min(max(prob + sign * RANK_MARGIN, 0.0), 1.0)
        for prob in probabilities.values()
        for sign in (-1, 1)
    ]
    # Ignore the sketch for small groups: the margin would be less than a few ranks, and clamping saves nothing.
    approx_bounds = F.when(
        F.count("*") > 2 * SKETCH_ACCURACY,
        F.percentile_approx(number, bound_probs, SKETCH_ACCURACY),
    )
    bounds_df = (
        points.groupBy("item")
        .agg(approx_bounds.alias("bounds"))
        .filter(F.col("bounds").isNotNull())
    )

    def clamped_quantile(index: int, prob: float) -> Column:
        lower = F.col("bounds")[2 * index]
        upper = F.col("bounds")[2 * index + 1]
        return F.percentile(F.least(F.greatest(number, lower), upper), prob)

    quantiles = (
        clamped_quantile(index, prob).alias(name)
        for index, (name, prob) in enumerate(probabilities.items())
    )
    joined_df = Lookup(bounds_df, ["item"]).join(points, day(), "left")
    return joined_df.groupBy("item").agg(F.count("*").alias("n_points"), *quantiles)

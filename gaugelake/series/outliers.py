"""Detection of spikes and sentinel values using each item's exact median and median absolute deviation (MAD)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.operators.lookup import Lookup
from gaugelake.operators.sizing import sized_partitions
from gaugelake.series.points import day
from gaugelake.series.quantiles import exact_quantiles
from gaugelake.workspace import materialize

# Scale factor and outlier threshold for the modified z-score of Iglewicz and Hoaglin.
MODIFIED_Z_SCORE_FACTOR = 0.6745
MODIFIED_Z_SCORE_THRESHOLD = 3.5


def find_robust_outliers(
    points: DataFrame, threshold: float = MODIFIED_Z_SCORE_THRESHOLD
) -> DataFrame:
    """Return the points whose absolute modified z-score exceeds ``threshold``.

    Items dominated by a single value have a MAD of zero and are not scored.
    """
    deviation = F.col("reading_number") - F.col("median_value")
    with sized_partitions(points):
        points = materialize(
            points.select(
                "item", "reading_time", "reading_number"
            ).sortWithinPartitions("item")
        )
        points_with_median = _with_median(
            points, F.col("reading_number"), "median_value"
        )
        points_with_mad = _with_median(points_with_median, F.abs(deviation), "mad")
    scored = points_with_mad.withColumn(
        "score", F.try_divide(MODIFIED_Z_SCORE_FACTOR * deviation, F.col("mad"))
    )
    return scored.filter(F.abs("score") > threshold)


def _with_median(points: DataFrame, value: Column, name: str) -> DataFrame:
    medians = exact_quantiles(points, value, {name: 0.5}).select("item", name)
    return Lookup(medians, ["item"]).join(points, day())

"""Cluster channels by daily shape (steady, spiky, stepped or ramping), independent of their unit."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.operators.sizing import repartition_by_size
from gaugelake.workspace import checkpoint

FEATURES = ["level", "spread", "roughness"]


def compute_day_shapes(points: DataFrame, min_points: int = 20) -> DataFrame:
    """Compute shape features per item and day, normalized by the day's range.

    ``level`` is the mean minus the minimum, ``spread`` the standard deviation, and ``roughness`` the mean absolute
    difference between consecutive points. Days with a constant value or fewer than ``min_points`` points are dropped.
    """
    number = F.col("reading_number")
    abs_diff = F.abs(
        number
        - F.lag(number).over(
            Window.partitionBy("item", "reading_date").orderBy("reading_time")
        )
    )
    with_date = points.withColumn("reading_date", F.to_date("reading_time"))
    with_diff = repartition_by_size(with_date, "item", "reading_date").withColumn(
        "step", abs_diff
    )
    daily_stats = with_diff.groupBy("item", "reading_date").agg(
        F.count("*").alias("n_points"),
        (F.max(number) - F.min(number)).alias("range"),
        (F.avg(number) - F.min(number)).alias("level"),
        F.stddev_pop(number).alias("spread"),
        F.avg("step").alias("roughness"),
    )
    valid_days = daily_stats.filter(
        (F.col("n_points") >= min_points) & (F.col("range") > 0)
    )
    return valid_days.select(
        "item",
        "reading_date",
        *((F.col(name) / F.col("range")).alias(name) for name in FEATURES)
    )


def cluster_item_days(
    points: DataFrame, n_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return the output of ``compute_day_shapes`` with each row's k-means cluster in ``cluster_no``."""
    shapes = checkpoint(compute_day_shapes(points))
    if len(shapes.select(*FEATURES).distinct().take(2)) < 2:
        return shapes.withColumn("cluster_no", F.lit(0))
    vectors = shapes.withColumn("features", array_to_vector(F.array(*FEATURES)))
    model = KMeans(
        k=n_clusters, seed=seed, maxIter=40, tol=1e-3, predictionCol="cluster_no"
    ).fit(vectors)
    return model.transform(vectors).drop("features")

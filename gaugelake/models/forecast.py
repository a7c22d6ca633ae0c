"""Each item's next reading, from a small autoregression that spikes and markers can't pull around.

The model starts from the median of the last three points, and learns how far the next point tends to follow the latest
points away from that level. Every training example is scaled to unit length first, which caps the weight of outliers
and makes the model independent of the item's unit. The scaled products are summed as whole numbers, so the fit is the
same whatever the order of the rows.
"""

from collections.abc import Iterator
from datetime import datetime
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.functions.times import time_literal
from gaugelake.operators.lookup import Lookup
from gaugelake.operators.sizing import repartition_by_size
from gaugelake.operators.tasks import map_records
from gaugelake.series.points import day
from gaugelake.workspace import materialize

LAGS = ["lag_1", "lag_2", "lag_3", "lag_4"]
FIXED_POINT = 1 << 30
RIDGE = 2.0


def forecast_next_values(
    points: DataFrame, start: datetime, min_points: int = 50
) -> DataFrame:
    """Predict every point from ``start`` on, for the items with ``min_points`` points to learn from before it."""
    examples = materialize(with_lags(points))
    is_training = F.col("reading_time") < time_literal(start)
    models = Lookup(_fit(examples.filter(is_training), min_points), ["item"])
    correction = sum(
        F.col("weights")[index] * (F.col(lag) - _baseline_level())
        for index, lag in enumerate(LAGS)
    )
    return models.join(examples.filter(~is_training), day()).select(
        "item",
        "reading_time",
        F.col("reading_number").alias("actual"),
        (_baseline_level() + correction).alias("predicted"),
    )


def with_lags(points: DataFrame) -> DataFrame:
    """Each point with the numbers before it, however long ago. At the start of a series the oldest one is repeated.

    Points look back within their day. Only the last few numbers of each day take part in the pass along the series.
    """
    number = F.col("reading_number")
    n_lags = len(LAGS)
    daily = points.select("item", day().alias("day"), "reading_time", number)
    # With this filter stated, the join infers none for just one of its sides, and both can share the shuffle.
    daily = repartition_by_size(
        daily.filter(F.col("item").isNotNull() & F.col("day").isNotNull()),
        "item",
        "day",
    )
    in_day = Window.partitionBy("item", "day").orderBy("reading_time")
    recent = F.array_compact(
        F.array(*(F.lag(number, steps + 1).over(in_day) for steps in range(n_lags)))
    )
    local = daily.withColumns(
        {"recent": recent, "is_last": F.lead("reading_time").over(in_day).isNull()}
    )

    days_before = Window.partitionBy("item").orderBy("day").rowsBetween(-n_lags, -1)
    tails = F.collect_list(F.array_prepend("recent", number)).over(days_before)
    inherited = local.filter("is_last").select(
        "item", "day", F.flatten(F.reverse(tails)).alias("earlier")
    )
    joined = local.join(inherited, ["item", "day"], "left").withColumn(
        "past", F.concat("recent", "earlier")
    )
    lags = (
        F.get("past", F.least(F.lit(back), F.size("past") - 1)).alias(lag)
        for back, lag in enumerate(LAGS)
    )
    return joined.select("item", "reading_time", number, *lags)


def _baseline_level() -> Column:
    first, second, third = LAGS[:3]
    return F.greatest(F.least(first, second), F.least(F.greatest(first, second), third))


def _fit(examples: DataFrame, min_points: int) -> DataFrame:
    terms = [*LAGS, "reading_number"]
    levelled = examples.withColumn("level", _baseline_level())
    centred = levelled.withColumns(
        {term: F.col(term) - F.col("level") for term in terms}
    )
    scaled = centred.withColumn(
        "weight",
        F.try_divide(F.lit(FIXED_POINT), sum(F.col(t) * F.col(t) for t in terms)),
    )
    products = (
        F.col(a) * F.col(b) * F.col("weight")
        for a, b in combinations_with_replacement(terms, 2)
    )
    gram = F.array(
        *(F.coalesce(F.sum(product.try_cast("long")), F.lit(0)) for product in products)
    )
    statistics = (
        scaled.groupBy("item")
        .agg(F.count("*").alias("n"), gram.alias("gram"))
        .filter(F.col("n") >= min_points)
    )

    def solve(items: Iterator[dict]) -> Iterator[dict]:
        upper = np.triu_indices(len(terms))
        for item in items:
            sums = np.zeros((len(terms), len(terms)))
            sums[upper] = sums.T[upper] = item["gram"] / FIXED_POINT
            weights = np.linalg.solve(
                sums[:-1, :-1] + RIDGE * np.eye(len(LAGS)), sums[:-1, -1]
            )
            yield {"item": item["item"], "weights": weights}

    return map_records(statistics, solve, "item string, weights array<double>")

"""Estimate an item from correlated items recorded with it, to impute missing values and detect anomalies.

Each item gets a simple linear regression on each correlated item. Its estimate is the weighted mean of the predictions
from its top predictors that have a plausible value at that timestamp. If none does, it falls back to all its other
predictors that do. Unlike a single multiple regression, this needs no refit when some predictors are missing.
"""

from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.functions.times import HOUR, period_index, time_literal
from gaugelake.functions.values import to_number
from gaugelake.operators.lookup import Lookup
from gaugelake.operators.sizing import repartition_by_size, sized_partitions
from gaugelake.series.correlation import compute_pair_moments
from gaugelake.series.points import day, second, get_timestamped_current_rows
from gaugelake.series.quantiles import exact_quantiles
from gaugelake.workspace import materialize

MOMENT_KEY = ["source_file", "reading_time"]
FILE_HOUR_KEY = ["source_file", "hour"]
REGRESSION_COLUMNS = [
    "target",
    "slope",
    "intercept",
    "weight",
    "uncertainty",
    "low",
    "high",
]
N_PREDICTORS = 6
MIN_SHARED_POINTS = 20
MIN_CORRELATION = 0.5
MIN_ERROR_SCALE = 0.01

# A value is plausible if it is within this many range widths of its item's 5th to 95th percentile range.
PLAUSIBLE_RANGE_FACTOR = 1.5

# The 90th percentile of the absolute error under a normal distribution, in standard deviations.
NORMAL_P90 = 1.645


@dataclass(frozen=True)
class PartnerModel:
    """Each item's median and plausible range, top regressions by predictor, and fallback regressions by target."""

    ranges: Lookup
    lines: Lookup
    reserves: Lookup

    @classmethod
    def fit(cls, points: DataFrame, n_predictors: int = N_PREDICTORS) -> Self:
        """Fit pairwise regressions for items recorded together, and select each item's top ``n_predictors``."""
        quantiles = exact_quantiles(
            points, F.col("reading_number"), {"low": 0.05, "median": 0.5, "high": 0.95}
        )
        low, high = F.col("low"), F.col("high")
        margin = PLAUSIBLE_RANGE_FACTOR * (high - low)
        ranges = Lookup(
            quantiles.withColumns({"low": low - margin, "high": high + margin}),
            ["item"],
        )

        pairs = compute_pair_moments(
            ranges.join(points, day()).filter(_is_plausible()), MIN_SHARED_POINTS
        )
        correlated = pairs.filter(F.abs("correlation") >= MIN_CORRELATION)
        fits = correlated.select(
            F.inline(
                F.array(
                    _fit_linear_regression("a", "b"), _fit_linear_regression("b", "a")
                )
            )
        )
        rank = F.row_number().over(
            Window.partitionBy("target").orderBy(F.desc("weight"), "item")
        )
        ranked = fits.withColumn("is_best", rank <= n_predictors)
        ranked = materialize(
            ranked.join(ranges.facts.select("item", "low", "high"), "item")
        )
        best = (
            ranked.filter("is_best")
            .groupBy("item")
            .agg(F.collect_list(F.struct(*REGRESSION_COLUMNS)).alias("lines"))
        )
        fallbacks = ranked.filter("NOT is_best")
        fallback_flags = fallbacks.select(
            F.col("target").alias("item"), F.lit(True).alias("has_reserves")
        ).distinct()
        return cls(
            ranges,
            Lookup(best.join(fallback_flags, "item", "full"), ["item"]),
            Lookup(fallbacks, ["target"]),
        )

    def estimate(self, df: DataFrame) -> DataFrame:
        """Return ``actual`` and ``estimate`` for current rows with a ``reading_number`` column.

        Estimates use the other rows with the same source file and timestamp. ``uncertainty`` is the typical error of
        the contributing regressions. Both it and the estimate are null where no predictor has a plausible value.
        """
        needs_fallback = F.col("is_open")
        is_needed = F.bool_or(needs_fallback).over(
            Window.partitionBy("reading_time", *FILE_HOUR_KEY)
        )
        primary = materialize(
            self._tally(df).withColumn("is_needed", is_needed).drop("hour")
        )

        # Use fallback predictors only for rows still lacking an estimate, so only those timestamps are shuffled.
        unresolved = primary.filter(needs_fallback).select(
            F.col("item").alias("target"), *MOMENT_KEY, "actual"
        )
        observed = primary.filter("is_needed").select(
            "item", *MOMENT_KEY, F.col("actual").alias("reading_number")
        )
        predictions = self.reserves.join(unresolved, day()).join(
            observed, ["item", *MOMENT_KEY], "left"
        )
        predictions = predictions.withColumns(
            {
                "estimate": _linear_prediction(),
                "weight": F.when(_is_plausible(), F.col("weight")),
            }
        )
        fallback = predictions.groupBy(
            F.col("target").alias("item"), *MOMENT_KEY, "actual"
        )
        fallback = materialize(
            fallback.agg(_weighted_mean("estimate"), _weighted_mean("uncertainty"))
        )
        return (
            primary.filter(~needs_fallback)
            .select(*fallback.columns)
            .unionByName(fallback)
        )

    def _tally(self, df: DataFrame) -> DataFrame:
        """Estimate each row from its top predictors. Set ``is_open`` if none is usable and fallback predictors exist.

        Each item's hour of readings is shuffled as one row, together with its regressions. That row is exploded into
        predictions in the task that holds all rows for the same file and timestamp, so predictions are never shuffled.
        """
        by_hour = df.withColumn("hour", period_index(second(), HOUR)).groupBy(
            "hour", "source_file", "item"
        )
        hourly_points = by_hour.agg(
            F.collect_list(F.struct("reading_time", "reading_number")).alias("points")
        )
        partitioned = repartition_by_size(
            self.lines.join(hourly_points, F.col("hour"), "left"), *FILE_HOUR_KEY
        )
        # The null appended to an item's regressions produces the row for its own observed value.
        by_fit = partitioned.withColumn(
            "line", F.explode_outer(F.array_append("lines", F.lit(None)))
        )
        exploded = by_fit.select(
            *FILE_HOUR_KEY, "item", "has_reserves", "line.*", F.inline("points")
        )
        is_observed = F.col("target").isNull()
        valid = exploded.filter(is_observed | _is_plausible()).withColumn(
            "estimate", _linear_prediction()
        )
        aggregated = valid.groupBy(
            F.coalesce("target", "item").alias("item"), *MOMENT_KEY, "hour"
        ).agg(
            F.max(F.when(is_observed, F.col("reading_number"))).alias("actual"),
            _weighted_mean("estimate"),
            _weighted_mean("uncertainty"),
            F.bool_or(F.when(is_observed, F.col("has_reserves").isNotNull())).alias(
                "has_reserves"
            ),
        )
        observed = aggregated.filter(F.col("has_reserves").isNotNull())
        return observed.withColumn(
            "is_open", F.col("estimate").isNull() & F.col("has_reserves")
        ).drop("has_reserves")


def _linear_prediction() -> Column:
    return F.col("intercept") + F.col("slope") * F.col("reading_number")


def _weighted_mean(name: str) -> Column:
    return F.try_divide(F.sum(F.col("weight") * F.col(name)), F.sum("weight")).alias(
        name
    )


def _is_plausible() -> Column:
    return F.col("reading_number").between(F.col("low"), F.col("high"))


def _fit_linear_regression(target: str, predictor: str) -> Column:
    """Regress one item of a pair on the other by least squares. Close fits on many points get the highest weight."""
    slope = F.try_divide(F.col("products"), F.col(f"squares_{predictor}"))
    unexplained = 1 - F.col("correlation") ** 2 + 5 / F.col("n_pairs")
    return F.struct(
        F.col(f"item_{predictor}").alias("item"),
        F.col(f"item_{target}").alias("target"),
        slope.alias("slope"),
        (F.col(f"mean_{target}") - slope * F.col(f"mean_{predictor}")).alias(
            "intercept"
        ),
        (unexplained**-2).alias("weight"),
        F.sqrt(unexplained * F.col(f"squares_{target}") / F.col("n_pairs")).alias(
            "uncertainty"
        ),
    )


def impute(
    readings: DataFrame,
    start: datetime,
    min_points: int = 50,
    n_predictors: int = N_PREDICTORS,
) -> DataFrame:
    """Estimate all current rows from ``start`` on, null or not, for items with at least ``min_points`` earlier points.

    Where no predictor was recorded, the estimate falls back to the item's training median.
    """
    value = to_number(F.col("reading_value")).alias("reading_number")
    is_training = F.col("reading_time") < time_literal(start)
    with sized_partitions(readings):
        current = materialize(
            get_timestamped_current_rows(readings).select("item", *MOMENT_KEY, value)
        )
        model = PartnerModel.fit(
            current.filter(is_training & F.col("reading_number").isNotNull()),
            n_predictors,
        )
        estimated = model.ranges.join(
            model.estimate(current.filter(~is_training)), day()
        )
    eligible = estimated.filter(F.col("n_points") >= min_points)
    return eligible.select(
        "item",
        "reading_time",
        "actual",
        F.coalesce("estimate", "median").alias("estimate"),
    )


def score_moments(
    points: DataFrame, threshold: float = 8.0, n_predictors: int = N_PREDICTORS
) -> DataFrame:
    """Compute an anomaly score for each source file and timestamp from the residuals of its items.

    An item's deviation is its residual divided by the typical error for the available predictors. ``score`` is the root
    mean square of a timestamp's deviations. ``top_item`` has the largest absolute deviation, and the timestamp is an
    anomaly if that exceeds ``threshold``. An item with no plausible predictor value is compared with its own median and
    spread, so every timestamp with two or more points is scored.
    """
    with sized_partitions(points):
        points = materialize(points)
        model = PartnerModel.fit(points, n_predictors)
        return materialize(
            _score_residuals(model.estimate(points), model.ranges, threshold)
        )


def _score_residuals(
    estimated: DataFrame, ranges: Lookup, threshold: float
) -> DataFrame:
    has_predictor = F.col("uncertainty").isNotNull()
    residual = F.col("actual") - F.col("estimate")
    error_p90 = exact_quantiles(
        estimated.filter(has_predictor),
        F.abs(residual / F.col("uncertainty")),
        {"p90": 0.9},
    )

    # A near-constant item has zero spread, so scale it by its magnitude instead.
    item_spread = (
        (F.col("high") - F.col("low"))
        / (1 + 2 * PLAUSIBLE_RANGE_FACTOR)
        / (2 * NORMAL_P90)
    )
    scale = F.coalesce(
        "uncertainty", F.nullifzero(item_spread), F.greatest(F.abs("median"), F.lit(1))
    )
    filled = ranges.join(estimated, day()).withColumn(
        "estimate", F.coalesce("estimate", "median")
    )
    errors = filled.withColumn("error", residual / scale)
    scaled = Lookup(error_p90, ["item"]).join(errors, day(), "left")
    typical_error = F.when(
        has_predictor, F.greatest(F.col("p90") / NORMAL_P90, F.lit(MIN_ERROR_SCALE))
    ).otherwise(1)
    deviation = F.col("error") / typical_error
    top = F.max(
        F.struct(
            F.abs(deviation).alias("size"),
            "item",
            "actual",
            "estimate",
            deviation.alias("deviation"),
        )
    )
    scores = scaled.groupBy(*MOMENT_KEY).agg(
        F.count("*").alias("n_items"),
        F.sqrt(F.avg(deviation * deviation)).alias("score"),
        *(
            top[field].alias(f"top_{field}")
            for field in ("item", "actual", "estimate", "deviation")
        ),
        (top["size"] > threshold).alias("is_anomaly"),
    )
    return scores.filter(F.col("n_items") > 1)

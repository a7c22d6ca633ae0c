"""Change point detection: split each item's daily series into constant-level segments by binary segmentation."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.times import from_epoch_seconds
from gaugelake.operators.tasks import map_records
from gaugelake.series.points import collect_daily_series

TIE_TOLERANCE = 1e-9


def find_level_segments(
    points: DataFrame, min_points: int = 10, min_gain: float = 0.3
) -> DataFrame:
    """Recursively split each item's daily series into constant-level segments.

    A split must reduce the segment's sum of squared deviations by more than the fraction ``min_gain`` and leave at
    least ``min_points`` points on each side.
    """

    def segment_days(days: Iterator[dict]) -> Iterator[dict]:
        for day in days:
            stack = [(day["seconds"], day["numbers"])]
            while stack:
                seconds, values = stack.pop()
                if split := _find_best_split(values, min_points, min_gain):
                    stack += [
                        (seconds[split:], values[split:]),
                        (seconds[:split], values[:split]),
                    ]
                else:
                    yield dict(
                        item=day["item"],
                        start=seconds[0],
                        end=seconds[-1],
                        n=len(values),
                        mean=values.mean(),
                    )

    return map_records(
        collect_daily_series(points),
        segment_days,
        "item string, start long, end long, n long, mean double",
    ).select(
        "item",
        from_epoch_seconds(F.col("start")).alias("segment_start"),
        from_epoch_seconds(F.col("end")).alias("segment_end"),
        F.col("n").alias("n_points"),
        F.col("mean").alias("mean_value"),
    )


def _find_best_split(
    values: np.ndarray, min_points: int, min_gain: float
) -> int | None:
    """Return the split index with the highest gain (earliest on ties), or ``None`` if no gain exceeds ``min_gain``."""
    n = len(values)
    if n < 2 * min_points or values.min() == values.max():
        return None
    deviations = values - values[0]
    deviations -= deviations.mean()
    cost = deviations @ deviations
    left_sizes = np.arange(min_points, n - min_points + 1)
    gains = (
        deviations.cumsum()[left_sizes - 1] ** 2
        * n
        / (left_sizes * (n - left_sizes))
        / cost
    )
    if gains.max() - min_gain < TIE_TOLERANCE:
        return None
    return int(left_sizes[np.argmax(gains > gains.max() - TIE_TOLERANCE)])

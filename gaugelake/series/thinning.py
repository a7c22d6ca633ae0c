"""Deadband filtering: keep a point only if it falls outside the band around the last kept point.

Each decision depends on the previous one, but days can still be processed in parallel. Whichever band carries over
into a day, the first point outside it (the entry point) is a new running minimum or maximum of that day. From that
point on, the result is independent of earlier days. The filter runs in three steps:

1. For each day, list the candidate entry points and the last kept value (the exit value) that each would lead to.
2. For each item, scan these daily summaries instead of the raw points to select each day's actual entry point.
3. Filter each day starting from its entry point.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.times import from_epoch_seconds
from gaugelake.operators.tasks import map_records, map_to_rows
from gaugelake.series.points import collect_daily_series
from gaugelake.workspace import LARGE_ROW_WRITE_OPTIONS, materialize

SERIES_SCHEMA = "item string, day long, seconds array<long>, numbers array<double>, successors array<long>"
ENTRY_POINTS_SCHEMA = "n_points long, entries array<long>, entry_numbers array<double>, exit_numbers array<double>"
KEPT_POINT_FIELDS = {"second": "long", "reading_number": "double", "n_covered": "long"}


def apply_deadband_filter(points: DataFrame, band: float = 0.02) -> DataFrame:
    """Return the points that differ from the last kept value by more than the relative tolerance ``band``.

    ``n_covered`` is the number of input points that each kept point represents, including itself.
    """
    if not 0 <= band < 1:
        raise ValueError("band must be at least 0 and below 1")
    candidates_df = map_records(
        collect_daily_series(points),
        partial(_list_entry_points, band),
        f"{SERIES_SCHEMA}, {ENTRY_POINTS_SCHEMA}",
    )
    daily_df = materialize(candidates_df, **LARGE_ROW_WRITE_OPTIONS)

    summaries_df = (
        daily_df.drop("seconds", "numbers", "successors")
        .repartition("item")
        .sortWithinPartitions("item", "day")
    )
    entry_points_df = map_records(
        summaries_df,
        partial(_select_entry_points, band),
        "item string, day long, entry long, n_later long",
    )

    joined_df = daily_df.select("item", "day", "seconds", "numbers", "successors").join(
        entry_points_df, ["item", "day"]
    )
    filtered_df = map_to_rows(
        joined_df, _emit_kept_points, KEPT_POINT_FIELDS, shared="item string"
    )
    return filtered_df.select(
        "item",
        from_epoch_seconds(F.col("second")).alias("reading_time"),
        "reading_number",
        "n_covered",
    )


def _find_successors(values: np.ndarray, band: float) -> np.ndarray:
    """Return the index of the next point outside each point's band, or ``len(values)`` if there is none.

    Uses binary lifting over a sparse table of range minima and maxima.
    """
    n = len(values)
    sparse_table = [(values, values)]
    for level in range((n - 1).bit_length()):
        shifted = np.minimum(np.arange(n) + (1 << level), n - 1)
        mins, maxes = sparse_table[-1]
        sparse_table.append(
            (np.minimum(mins, mins[shifted]), np.maximum(maxes, maxes[shifted]))
        )
    tolerances = band * np.abs(values)
    successors = np.arange(1, n + 1)
    for level, (mins, maxes) in reversed(list(enumerate(sparse_table))):
        indices = np.minimum(successors, n - 1)
        is_in_band = (
            np.maximum(maxes[indices] - values, values - mins[indices]) <= tolerances
        )
        successors = np.minimum(successors + is_in_band * (1 << level), n)
    return successors


def _list_entry_points(band: float, days: Iterator[dict]) -> Iterator[dict]:
    for day in days:
        values, n = day["numbers"], len(day["numbers"])
        successors = _find_successors(values, band)
        exit_indices = np.where(successors < n, successors, np.arange(n))
        for _ in range(n.bit_length()):
            exit_indices = exit_indices[exit_indices]

        mins = np.minimum.accumulate(values)[:-1]
        maxes = np.maximum.accumulate(values)[:-1]
        # Any band containing the day's first value is narrower than this, so later extrema can't be entry points.
        in_one_band = maxes - mins <= 2.01 * band * abs(values[0]) / (1 - band)
        entries = np.flatnonzero(
            np.r_[True, in_one_band & ((values[1:] < mins) | (values[1:] > maxes))]
        )
        candidates = {
            "entries": entries,
            "entry_numbers": values[entries],
            "exit_numbers": values[exit_indices[entries]],
        }
        yield day | candidates | {"successors": successors, "n_points": n}


def _select_entry_points(band: float, days: Iterator[dict]) -> Iterator[dict]:
    """Yield the entry point of each day that keeps at least one point.

    ``n_later`` counts the points on later days that are represented by the day's last kept point.
    """
    for item, item_days in groupby(days, itemgetter("item")):
        pending = last_value = None
        for day in item_days:
            out_of_band = (
                np.flatnonzero(
                    np.abs(day["entry_numbers"] - last_value) > band * abs(last_value)
                )
                if pending
                else [0]
            )
            if len(out_of_band) == 0:
                pending["n_later"] += day["n_points"]
                continue
            entry = day["entries"][out_of_band[0]]
            last_value = day["exit_numbers"][out_of_band[0]]
            if pending:
                yield pending | {"n_later": pending["n_later"] + entry}
            pending = {"item": item, "day": day["day"], "entry": entry, "n_later": 0}
        yield pending


def _emit_kept_points(days: Iterator[dict]) -> Iterator[dict]:
    for day in days:
        successors = day["successors"].tolist()
        kept_indices = [day["entry"]]
        while successors[kept_indices[-1]] < len(successors):
            kept_indices.append(successors[kept_indices[-1]])
        n_covered = np.diff([*kept_indices, len(successors) + day["n_later"]])
        yield dict(
            zip(
                KEPT_POINT_FIELDS,
                [day["seconds"][kept_indices], day["numbers"][kept_indices], n_covered],
            ),
            item=day["item"],
        )

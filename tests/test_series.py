"""Tests for time series jobs that can't be expressed in SQL, and for edge cases of partitioning by day."""

import random
import statistics
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugelake.queries import series
from gaugelake.series.continuity import constant_stretches, forward_fill
from gaugelake.series.correlation import compute_item_correlations
from gaugelake.series.counters import compute_daily_consumption
from gaugelake.series.outliers import find_robust_outliers
from gaugelake.series.points import extract_points
from gaugelake.series.quantiles import exact_quantiles
from gaugelake.series.resample import (
    align_to_meter,
    interpolate_grid,
    compute_rolling_stats,
)
from gaugelake.series.segments import find_level_segments
from gaugelake.series.thinning import apply_deadband_filter
from tests.support import plain
from tests.support.rows import (
    assert_same_rows,
    make_readings_df,
    with_query_result,
    collect_rows,
    read_table_rows,
)

MIDNIGHT = datetime(2025, 1, 1)


def time_at_second(seconds):
    return MIDNIGHT + timedelta(seconds=seconds)


def make_points_df(spark, series_by_item):
    rows = [
        (time, item, f"{value:.17g}")
        for item, points in series_by_item.items()
        for time, value in points
    ]
    return extract_points(make_readings_df(spark, rows))


def every(step_seconds, values):
    return [
        (time_at_second(n * step_seconds), float(value))
        for n, value in enumerate(values)
    ]


def downsample_series(series_by_item):
    rows = []
    for item, points in series_by_item.items():
        for n, (time, value) in enumerate(points):
            if n == 0 or abs(value - rows[-1][2]) > 0.02 * abs(rows[-1][2]):
                rows.append([item, time, value, 0])
            rows[-1][3] += 1
    return list(map(tuple, rows))


def split_into_segments(item, points):
    values = np.array([value for _, value in points])
    cost = values.var() * len(values)
    candidate_splits = range(10, len(points) - 9) if len(set(values)) > 1 else []
    gains = {
        n: cost - values[:n].var() * n - values[n:].var() * (len(points) - n)
        for n in candidate_splits
    }
    best_gain = max(gains.values(), default=0)
    if not gains or best_gain - 0.3 * cost < 1e-9 * cost:
        return [(item, points[0][0], points[-1][0], len(points), float(values.mean()))]
    split_index = min(n for n, gain in gains.items() if best_gain - gain < 1e-9 * cost)
    return split_into_segments(item, points[:split_index]) + split_into_segments(
        item, points[split_index:]
    )


@with_query_result(series.deadband_thinning)
def test_deadband_filter_matches_sequential_reference(result, site):
    expected = downsample_series(
        plain.get_series_by_item(read_table_rows(site, "stored_readings"))
    )
    assert_same_rows(result, expected)


def test_deadband_filter_carries_state_across_days(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    rng = random.Random(1)
    values_by_item = {
        "slow ramp": [1000 + n * 0.07 for n in range(1500)],
        "falling through zero": [30 - n * 0.05 for n in range(1500)],
        "walk": 100 + np.cumsum([rng.gauss(0, 0.4) for _ in range(1500)]),
        "widening": [100 + (-1) ** n * n * 0.003 for n in range(1500)],
        "on the edge": [rng.choice([0, 49, 50, 51, 52.02, -50]) for _ in range(300)],
        "constant": [5] * 100,
        "single": [0],
    }
    series_by_item = {
        item: every(2500, values) for item, values in values_by_item.items()
    }
    assert_same_rows(
        apply_deadband_filter(make_points_df(spark, series_by_item)),
        downsample_series(series_by_item),
    )


@with_query_result(series.level_shift_segments)
def test_segments_match_brute_force_reference(result, site):
    expected = [
        segment
        for item, points in plain.get_series_by_item(
            read_table_rows(site, "stored_readings")
        ).items()
        for _, day_points in groupby(points, lambda point: point[0].date())
        for segment in split_into_segments(item, list(day_points))
    ]
    assert_same_rows(result, expected)


def test_segmentation_breaks_ties_by_earliest_split(spark):
    points = make_points_df(spark, {"a": every(1, [0.1] * 10 + [0.2] + [0.3] * 10)})
    assert sorted(row[1:4] for row in collect_rows(find_level_segments(points))) == [
        (time_at_second(0), time_at_second(9), 10),
        (time_at_second(10), time_at_second(20), 11),
    ]


@pytest.mark.parametrize("n_points", [9000, 9001])
def test_outlier_medians_are_exact_with_bracketing(spark, n_points):
    rng = random.Random(n_points)
    values_by_item = {
        "skewed": [rng.lognormvariate(0, 1) for _ in range(n_points)],
        "two levels": [
            rng.random() + 100 * (n % 2) + 1e4 * (n == 1) for n in range(n_points)
        ],
    }
    expected = []
    for item, values in values_by_item.items():
        median = statistics.median(values)
        mad = statistics.median(abs(value - median) for value in values)
        scored = [
            (item, time, v, median, mad, 0.6745 * (v - median) / mad)
            for time, v in every(60, values)
        ]
        expected += [row for row in scored if abs(row[-1]) > 3.5]
    points = make_points_df(
        spark, {item: every(60, values) for item, values in values_by_item.items()}
    )
    assert_same_rows(find_robust_outliers(points), expected)


def test_quantiles_are_exact_at_any_probability(spark):
    values = np.random.default_rng(4).lognormal(size=30_000)
    probabilities = {"least": 0.0, "low": 0.05, "high": 0.9, "greatest": 1.0}
    actual = exact_quantiles(
        make_points_df(spark, {"a": every(7, values)}),
        F.col("reading_number"),
        probabilities,
    )
    assert_same_rows(
        actual, [("a", len(values), *np.quantile(values, list(probabilities.values())))]
    )


@pytest.mark.parametrize("tile_items, step", [(2, 500), (128, 500), (128, 50_000)])
def test_correlations_are_exact_across_tiles_and_for_badly_scaled_values(
    spark, tile_items, step
):
    rng = random.Random(3)
    noise = [rng.random() for _ in range(200)]
    series_by_item = {
        "counter": every(step, [1e6 + value for value in noise]),
        "huge": every(step, [-1e90 * value**2 for value in noise]),
        "constant": every(step, [0.1] * 200),
        "flat where sparse has points": every(
            step, [0.3 if n % 5 == 0 else 1e9 + n for n in range(200)]
        ),
        "tiny where sparse has points": every(
            step, [1e-6 * noise[n] if n % 5 == 0 else 1e9 for n in range(200)]
        ),
        "sparse": every(step, [value + rng.random() for value in noise])[::5],
        "rare": every(step, noise[:29]),
    }
    expected = []
    for a, b in combinations(sorted(series_by_item), 2):
        b_by_time = dict(series_by_item[b])
        x, y = zip(
            *(
                (Fraction(value), Fraction(b_by_time[time]))
                for time, value in series_by_item[a]
                if time in b_by_time
            )
        )
        xx, yy, xy = (
            len(x) * sum(i * j for i, j in zip(u, v)) - sum(u) * sum(v)
            for u, v in [(x, x), (y, y), (x, y)]
        )
        correlation = (
            (1 if xy > 0 else -1) * float(xy * xy / xx / yy) ** 0.5
            if xx and yy
            else None
        )
        expected += [(a, b, len(x), correlation)] * (len(x) >= 30)
    actual = compute_item_correlations(
        make_points_df(spark, series_by_item), tile_items=tile_items
    )
    assert "Window" not in actual._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(actual, expected)


def test_constant_stretches_merge_across_midnight_and_split_on_value_change(spark):
    values_by_item = {
        "three days": ["A"] * 450,
        "interrupted": ["A"] * 60 + ["B"] + ["A"] * 90,
        "two halves": [None] * 139 + ["A"] * 10 + ["B"],
    }
    rows = [
        (time_at_second(600 * n), item, value)
        for item, values in values_by_item.items()
        for n, value in enumerate(values)
    ]
    spans = [
        ("three days", 0, 449),
        ("interrupted", 0, 59),
        ("interrupted", 61, 150),
        ("two halves", 139, 148),
    ]
    expected = [
        (
            item,
            time_at_second(600 * first),
            time_at_second(600 * last),
            "A",
            last - first + 1,
        )
        for item, first, last in spans
    ]
    assert_same_rows(constant_stretches(make_readings_df(spark, rows)), expected)


def test_forward_fill_spans_days_without_values(spark):
    rows = [
        (time_at_second(-9), "a", None),
        (time_at_second(-1), "a", "ERR"),
        (time_at_second(5), "a", None),
        (time_at_second(10**8), "a", None),
        (time_at_second(6), "b", None),
    ]
    filled = [
        ("a", time_at_second(seconds), "ERR", time_at_second(-1))
        for seconds in (-1, 5, 10**8)
    ]
    unfilled = [
        ("a", time_at_second(-9), None, None),
        ("b", time_at_second(6), None, None),
    ]
    assert_same_rows(forward_fill(make_readings_df(spark, rows)), filled + unfilled)


def test_rolling_window_crosses_midnight_and_excludes_lower_bound(spark):
    points = make_points_df(
        spark,
        {
            "a": [
                (time_at_second(-2), 100),
                (time_at_second(-1), 1),
                (time_at_second(298), 3),
            ]
        },
    )
    assert max(collect_rows(compute_rolling_stats(points))) == (
        "a",
        time_at_second(298),
        2,
        2.0,
        1.0,
        3.0,
    )


def test_interpolation_fills_only_gaps_within_limit(spark):
    points = make_points_df(
        spark,
        {
            "a": [
                (time_at_second(-1), 0),
                (time_at_second(599), 600),
                (time_at_second(1200), 7),
            ]
        },
    )
    interpolated = [
        ("a", time_at_second(second), second + 1.0, True)
        for second in range(0, 599, 60)
    ]
    assert_same_rows(
        interpolate_grid(points),
        [*interpolated, ("a", time_at_second(1200), 7.0, False)],
    )


def test_meter_as_of_join_has_inclusive_one_minute_tolerance(spark):
    points = make_points_df(
        spark,
        {
            "meter": [(time_at_second(-1), 5)],
            "a": [(time_at_second(second), 0) for second in (-2, -1, 59, 60)],
        },
    )
    assert [
        row[4] for row in sorted(collect_rows(align_to_meter(points, "meter")))
    ] == [None, 5.0, 5.0, None]


def test_consumption_spans_days_and_handles_resets_and_sentinel_values(spark):
    values = {
        (1, 1): 5,
        (1, 2): 8,
        (1, 3): -9999,
        (4, 1): 10,
        (4, 2): 2,
        (5, 1): 1,
        (5, 2): 1,
    }
    points = make_points_df(
        spark,
        {
            "a": [
                (datetime(2025, 1, *day_hour), float(value))
                for day_hour, value in values.items()
            ]
        },
    )
    daily_rows = sorted(
        (date.day, *metrics)
        for _, date, *metrics in collect_rows(compute_daily_consumption(points))
    )
    assert daily_rows == [(1, 2, 0, 3.0), (4, 2, 1, 4.0), (5, 2, 1, 1.0)]

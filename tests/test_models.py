"""Tests for model accuracy on holdout data."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import groupby
from statistics import median

import numpy as np
import pytest

from gaugelake.models.column_labels import suggest_items
from gaugelake.models.day_shapes import cluster_item_days
from gaugelake.models.forecast import forecast_next_values, with_lags
from gaugelake.models.partners import impute, score_moments
from gaugelake.queries import models
from gaugelake.queries.models import TRAINING_END
from gaugelake.series.points import extract_points
from gaugelake.sources.snapshot import FILES_SCHEMA, Snapshot
from tests.support import plain
from tests.support.handmade import make_export
from tests.support.rows import (
    assert_same_rows,
    make_df,
    make_readings_df,
    with_query_result,
    collect_rows,
    read_table_rows,
)

TIMES = [TRAINING_END + timedelta(minutes=10 * n) for n in range(-300, 100)]
CHANNELS = {"a": (50, 1), "b": (900, -20), "c": (3, 0.1), "d": (0, 5), "noise": (7, 0)}


def make_sensor_rows(overrides=None):
    """Generate four items driven by one latent signal plus a noise item, applying ``overrides`` by (time, item)."""
    rng, signal, readings = random.Random(11), 0.0, {}
    for time in TIMES:
        signal = 0.97 * signal + rng.gauss(0, 1)
        for item, (offset, slope) in CHANNELS.items():
            readings[time, item] = (
                f"{offset + slope * signal + rng.gauss(0, 0.2 * abs(slope) or 1):.4f}"
            )
    return [(*key, value) for key, value in (readings | (overrides or {})).items()]


def get_training_medians(site):
    """Return the training median of each item with at least 50 training points."""
    training_values = {
        item: [value for time, value in points if time < TRAINING_END]
        for item, points in plain.get_series_by_item(
            read_table_rows(site, "stored_readings")
        ).items()
    }
    return {
        item: median(values)
        for item, values in training_values.items()
        if len(values) >= 50
    }


def get_holdout_rows(site):
    medians = get_training_medians(site)
    return [
        (item, time, float(value) if plain.is_numeric(value) else None)
        for time, item, value, *_ in plain.get_current_rows(
            read_table_rows(site, "stored_readings")
        )
        if item in medians and time and time >= TRAINING_END
    ]


def fraction_beating_baseline(rows, site):
    errors = defaultdict(list)
    medians = get_training_medians(site)
    for item, _, actual, predicted in rows:
        assert math.isfinite(predicted)
        if actual is not None:
            errors[item].append((abs(actual - predicted), abs(actual - medians[item])))
    median_errors = [
        np.median(pairs, axis=0) for pairs in errors.values() if len(pairs) >= 20
    ]
    return np.mean(
        [
            model_error < 0.7 * baseline_error
            for model_error, baseline_error in median_errors
        ]
    )


@with_query_result(models.forecast_next_value)
def test_forecasts_cover_holdout_points_and_beat_median_baseline(result, site):
    rows = collect_rows(result)
    assert_same_rows(
        [row[:3] for row in rows],
        [row for row in get_holdout_rows(site) if row[2] is not None],
    )
    assert fraction_beating_baseline(rows, site) >= 0.75


def test_forecasts_have_no_data_leakage_and_ignore_row_order(spark):
    def get_predictions(rows):
        forecast_df = forecast_next_values(
            extract_points(make_readings_df(spark, rows)), TRAINING_END
        )
        return sorted(
            (item, time, predicted)
            for item, time, _, predicted in collect_rows(forecast_df)
            if time <= TIMES[350]
        )

    assert get_predictions(make_sensor_rows()) == get_predictions(
        make_sensor_rows({(time, "a"): "1e9" for time in TIMES[350:]})[::-1]
    )


def test_lags_span_day_boundaries_and_empty_days(spark):
    times = [
        TRAINING_END + timedelta(hours=hours)
        for hours in (1, 2, 3, 4, 23, 24, 25, 100, 200, 300, 400, 500, 501)
    ]
    lagged_df = with_lags(
        extract_points(
            make_readings_df(
                spark, [(time, "a", str(n)) for n, time in enumerate(times)]
            )
        )
    )
    lags = [
        [max(n - offset, 0) if n else None for offset in range(1, 5)]
        for n in range(len(times))
    ]
    expected = [("a", time, n, *lags[n]) for n, time in enumerate(times)]
    assert sorted(collect_rows(lagged_df)) == expected


@with_query_result(models.impute_from_other_items)
def test_imputation_covers_holdout_rows_and_beats_median_baseline(result, site):
    rows = collect_rows(result)
    assert_same_rows([row[:3] for row in rows], get_holdout_rows(site))
    assert fraction_beating_baseline(rows, site) >= 0.4


def test_imputation_ignores_holdout_values_of_target_item(spark):
    def get_estimates(rows):
        return (
            impute(make_readings_df(spark, rows), TRAINING_END)
            .filter("item = 'a'")
            .select("reading_time", "estimate")
        )

    masked_values = {
        (time, "a"): [None, "ERR", "49"][n % 3] for n, time in enumerate(TIMES[300:])
    }
    assert_same_rows(
        get_estimates(make_sensor_rows(masked_values)),
        get_estimates(make_sensor_rows()),
    )


def test_imputation_falls_back_when_best_predictors_are_missing(spark):
    rng, rows = random.Random(2), []
    for time in TIMES:
        signal = rng.gauss(0, 1)
        identical_items = [f"twin {n}" for n in range(6) if time < TRAINING_END]
        rows += [(time, item, f"{signal:.3f}") for item in ("a", *identical_items)]
        rows.append((time, "cousin", f"{signal + rng.gauss(0, 0.1):.3f}"))
    estimates = collect_rows(
        impute(make_readings_df(spark, rows), TRAINING_END).filter("item = 'a'")
    )
    assert len(estimates) == 100 and all(
        abs(actual - estimate) < 0.4 for *_, actual, estimate in estimates
    )


def test_detects_in_range_value_that_deviates_from_correlated_items(spark):
    values = {
        time: float(value) for time, item, value in make_sensor_rows() if item == "b"
    }
    time_of_min = min(values, key=values.get)
    time_of_max = max(values, key=values.get)
    swapped_values = {
        (time_of_min, "b"): str(values[time_of_max]),
        (time_of_max, "b"): str(values[time_of_min]),
    }
    sentinel_values = {(TIMES[7], item): "-9999" for item in "abcd"}
    scores_df = score_moments(
        extract_points(
            make_readings_df(spark, make_sensor_rows(swapped_values | sentinel_values))
        )
    )
    assert scores_df.count() == len(TIMES)
    assert_same_rows(
        scores_df.filter("is_anomaly").select("reading_time", "top_item"),
        [*swapped_values, (TIMES[7], "c")],
    )


@with_query_result(models.multivariate_anomalies)
def test_anomalies_are_rare_and_scores_are_finite(result, site):
    rows = collect_rows(
        result.select(["source_file", "reading_time", "score", "is_anomaly"])
    )
    current_rows = plain.get_current_rows(read_table_rows(site, "stored_readings"))
    point_counts = Counter(
        (source, time)
        for time, _, value, source, *_ in current_rows
        if time and plain.is_numeric(value)
    )
    assert sorted(row[:2] for row in rows) == sorted(
        key for key, n_points in point_counts.items() if n_points > 1
    )
    assert all(math.isfinite(row[2]) for row in rows)
    assert np.mean([row[3] for row in rows]) < 0.06


@with_query_result(models.cluster_item_days)
def test_item_days_have_expected_features_and_compact_clusters(result, site):
    expected = []
    for item, points in plain.get_series_by_item(
        read_table_rows(site, "stored_readings")
    ).items():
        for day, group in groupby(points, lambda point: point[0].date()):
            x = np.array([value for _, value in group])
            if len(x) >= 20 and np.ptp(x):
                expected.append(
                    (
                        item,
                        day,
                        *np.array([x.mean() - x.min(), x.std(), abs(np.diff(x)).mean()])
                        / np.ptp(x),
                    )
                )
    rows = collect_rows(result)
    assert_same_rows([row[:5] for row in rows], expected)

    features = np.array([row[2:5] for row in rows])
    cluster_ids, assignments = np.unique([row[5] for row in rows], return_inverse=True)
    distances = np.array(
        [
            ((features - features[assignments == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(len(cluster_ids))
        ]
    )
    assert set(cluster_ids) <= set(range(5))
    assert np.mean(distances.argmin(axis=0) == assignments) >= 0.9
    assert distances[assignments, range(len(rows))].sum() <= 0.4 * features.var(
        axis=0
    ).sum() * len(rows)


@pytest.mark.parametrize(("n_points", "n_days"), [(19, 0), (20, 1)])
def test_clustering_handles_fewer_days_than_clusters(spark, n_points, n_days):
    rows = [(datetime(2025, 1, 1, hour), "a", str(hour)) for hour in range(n_points)]
    assert (
        cluster_item_days(extract_points(make_readings_df(spark, rows))).count()
        == n_days
    )


def test_recovers_items_removed_from_real_headers(spark, sample_site):
    history = plain.get_series_by_item(read_table_rows(sample_site, "stored_readings"))
    files, ground_truth = [], {}
    for n, export in enumerate(
        plain.select_exports(read_table_rows(sample_site, "inbox_files"))
    ):
        header = [",".join(line.split(",")[:2]) for line in export.lines[:3]]
        files.append(
            (
                f"{n}_USER.csv",
                TRAINING_END,
                make_export(*export.lines[3:], header=header),
            )
        )
        removed_items = {
            (files[-1][0], column_no): item
            for _, column_no, item, value in export.cells()
            if column_no > 2 and value
        }
        ground_truth |= {
            column: item for column, item in removed_items.items() if item in history
        }
    suggestions_df = suggest_items(
        make_df(spark, files, FILES_SCHEMA), Snapshot(spark, sample_site).stored()
    )
    suggested = {
        (path, column_no): item
        for path, column_no, item in collect_rows(
            suggestions_df.select("file_path", "column_no", "suggested_item")
        )
    }
    is_correct = [
        suggested[column] == item
        for column, item in ground_truth.items()
        if suggested[column]
    ]
    assert len(is_correct) > 0.75 * len(ground_truth) and np.mean(is_correct) > 0.85


def test_flags_shifted_header_but_not_correct_header(spark):
    rows = [
        (time, f"{item}<|>{item}<|>", value)
        for time, item, value in make_sensor_rows()
        if item in "abc"
    ]
    rows_by_time = groupby(rows[900:], lambda row: row[0])
    body = [
        f"{time:%Y/%m/%d %H:%M:%S},{','.join(row[2] for row in group)},"
        for time, group in rows_by_time
    ]
    headers = {"right_USER.csv": ",a,b,c", "shifted_USER.csv": ",b,c"}
    files = [
        (name, TRAINING_END, make_export(*body, header=[line, line, ",,,"]))
        for name, line in headers.items()
    ]
    suggestions_df = suggest_items(
        make_df(spark, files, FILES_SCHEMA), make_readings_df(spark, rows[:900])
    )
    expected = [
        (2, "misnamed", "a<|>a<|>"),
        (3, "misnamed", "b<|>b<|>"),
        (4, "unnamed", "c<|>c<|>"),
    ]
    actual_df = suggestions_df.select(
        "file_path", "column_no", "problem", "suggested_item"
    )
    assert_same_rows(actual_df, [("shifted_USER.csv", *column) for column in expected])


def test_suggestion_is_independent_of_number_of_items_sharing_token(spark):
    item_counts = (256, 257, 2000)
    rows = []
    files = []
    for n_items in item_counts:
        rows += [
            (TIMES[0], f"{n_items}<|>{n}<|>", "OFF", f"{n_items}.csv", "stamp")
            for n in range(n_items)
        ]
        rows += [
            (TIMES[1], f"{n_items}<|>{n}<|>", f"code {n}", f"{n_items}.csv", "stamp")
            for n in range(2, n_items)
        ]
        rows += [(TIMES[1], f"{n_items}<|>0<|>", "ON", f"{n_items}.csv", "stamp")]
        body = [
            f"2025/1/1 0:0:{n},ON,OFF,{'OFF' if n < 6 else 'code 77'},"
            for n in range(10)
        ]
        files.append(
            (
                f"{n_items}.csv",
                TRAINING_END,
                make_export(*body, header=[f",{n_items}", ",0", ","]),
            )
        )
    suggestions_df = suggest_items(
        make_df(spark, files, FILES_SCHEMA), make_readings_df(spark, rows)
    )
    expected = [
        (f"{n_items}.csv", column_no, f"{n_items}<|>{name}<|>", 1.0)
        for n_items in item_counts
        for column_no, name in ((3, 1), (4, 77))
    ]
    assert_same_rows(
        suggestions_df.select("file_path", "column_no", "suggested_item", "fit"),
        expected,
    )


@with_query_result(models.recover_unlabeled_columns)
def test_each_non_empty_unlabeled_column_is_listed_once(result, site):
    listed_columns = collect_rows(
        result.select(["file_path", "member_no", "column_no"])
    )
    unlabeled_columns = {
        (*export.place, column_no)
        for export in plain.select_exports(
            read_table_rows(site, "inbox_files"), patterns=("",), recursive=True
        )
        for column_no in range(len(export.header) + 2, export.width + 1)
        if any(line.cell(column_no) for line in export.sound)
    }
    assert unlabeled_columns <= set(listed_columns) and len(set(listed_columns)) == len(
        listed_columns
    )

"""Tests that compare approximate aggregates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from gaugelake.queries import store
from gaugelake.reports.sketches import find_frequent_values
from tests.support import plain
from tests.support.rows import (
    make_readings_df,
    with_query_result,
    collect_rows,
    read_table_rows,
)


def assert_frequency_estimates(estimates, exact_counts):
    n_values = sum(exact_counts.values())
    assert {
        value for value, count in exact_counts.items() if count >= 0.001 * n_values
    } <= estimates.keys()
    for value, estimate in estimates.items():
        assert exact_counts[value] >= 0.0005 * n_values
        assert abs(estimate - exact_counts[value]) <= 0.0005 * n_values


@with_query_result(store.approx_value_quantiles)
def test_quantiles_are_observed_values_within_rank_tolerance(result, site):
    values_by_item = defaultdict(list)
    for _, item, value, *_ in read_table_rows(site, "stored_readings"):
        if plain.is_numeric(value):
            values_by_item[item].append(float(value))
    rows = collect_rows(result)
    assert sorted(row[:2] for row in rows) == sorted(
        (item, len(values)) for item, values in values_by_item.items()
    )
    for item, n, *estimates in rows:
        sorted_values = sorted(values_by_item[item])
        for probability, estimate in zip((0.05, 0.5, 0.95), estimates):
            min_rank = bisect_left(sorted_values, estimate) + 1
            max_rank = bisect_right(sorted_values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - 0.01 * n - 1
                <= probability * n
                <= max_rank + 0.01 * n + 1
            )


@with_query_result(store.approx_distinct_keys)
def test_distinct_counts_are_within_five_percent(result, site):
    keys = [row[:2] for row in read_table_rows(site, "stored_readings")]
    keys += [
        (plain.parse_time(row[1]), row[2])
        for row in read_table_rows(site, "staged_readings")
    ]
    keys_by_period = defaultdict(list)
    for time, item in keys:
        for period in (
            (time.isoformat()[:7], time.isoformat()[:4], "all") if time else ()
        ):
            keys_by_period[period].append((time, item))
    rows = collect_rows(result)
    assert sorted(row[:2] for row in rows) == sorted(
        (period, len(period_keys)) for period, period_keys in keys_by_period.items()
    )
    for period, _, *estimates in rows:
        for estimate, values in zip(
            estimates, [keys_by_period[period], *zip(*keys_by_period[period])]
        ):
            assert abs(estimate - len(set(values))) <= max(2, 0.05 * len(set(values)))


@with_query_result(store.approx_frequent_values)
def test_frequent_values_are_found(result, site):
    exact_counts = Counter(
        row[2] for row in read_table_rows(site, "stored_readings") if row[2] is not None
    )
    assert_frequency_estimates(dict(collect_rows(result)), exact_counts)


def test_values_at_frequency_threshold_are_found_in_high_cardinality_input(spark):
    row_id = F.col("id")
    value_expr = (
        F.when(row_id % 1000 == 0, "spread")
        .when(row_id <= 600, "early")
        .when(row_id > 599_701, "too rare")
    )
    values_df = spark.range(600_000, numPartitions=2).select(
        value_expr.otherwise(row_id.cast("string")).alias("reading_value")
    )
    estimates = dict(collect_rows(find_frequent_values(values_df)))
    assert estimates.keys() == {"spread", "early"}
    assert_frequency_estimates(
        estimates, Counter(value for (value,) in collect_rows(values_df))
    )


def test_all_null_input_has_no_frequent_values(spark):
    assert find_frequent_values(make_readings_df(spark, [(None, "a", None)])).isEmpty()

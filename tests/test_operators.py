"""Tests for the skew-handling operators, using inputs that trigger their hot-key code paths."""

import random
from collections import Counter
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from gaugelake.operators.components import label_components
from gaugelake.operators.hot_keys import join_by_key
from gaugelake.operators.lookup import BROADCAST_LIMIT_SETTING, Lookup, salt
from gaugelake.operators.merge import current_rows
from gaugelake.operators.ordering import number_rows
from gaugelake.plans.staged import parse_staged
from gaugelake.queries.merges import DUPLICATE_CONFLICTS_SQL, READING_HISTORY_SQL
from gaugelake.reports import folder
from gaugelake.reports.duplicates import (
    find_duplicate_conflicts,
    group_overlapping_files,
)
from gaugelake.reports.history import build_reading_history
from gaugelake.sources.snapshot import Snapshot
from tests.support.rows import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    make_readings_df,
    collect_rows,
)

KEY_COLUMNS = "reading_time timestamp_ntz, item string"


@pytest.fixture(autouse=True)
def many_tasks(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_duplicate_keys_are_reduced_before_shuffle(spark, handmade_site):
    post_shuffle, _, pre_shuffle = get_executed_plan(
        current_rows(Snapshot(spark, handmade_site).stored())
    ).partition("Exchange")
    assert (
        "WindowGroupLimit" in post_shuffle
        and "WindowGroupLimit" in pre_shuffle
        and "Exchange" not in pre_shuffle
    )


def test_rows_are_numbered_in_order_when_first_sort_key_is_skewed(spark):
    df = spark.range(5000).select(
        F.when(F.col("id") % 4 == 0, -F.col("id")).alias("first"), "id"
    )
    sorted_rows = sorted(
        collect_rows(df), key=lambda row: (row[0] is not None, row[0] or 0, row[1])
    )
    assert collect_rows(number_rows(df, ["first", "id"], "n")) == [
        (*row, n) for n, row in enumerate(sorted_rows, start=1)
    ]


@pytest.mark.parametrize(("limit", "is_broadcast"), [("0", False), ("1000000", True)])
def test_lookup_is_broadcast_only_within_limit(spark, configure, limit, is_broadcast):
    configure(
        {BROADCAST_LIMIT_SETTING: limit, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    df = spark.range(9).select((F.col("id") % 3).alias("key"), "id")
    lookup = Lookup(
        make_df(spark, [(0, "a"), (1, "b")], "key long, fact string"), ["key"]
    )
    joined_df = lookup.join(df, F.col("id"), "left")
    assert ("Broadcast" in get_executed_plan(joined_df)) == is_broadcast
    assert_same_rows(joined_df, [(n % 3, n, ["a", "b", None][n % 3]) for n in range(9)])


def test_connected_components_handle_long_chains_and_large_stars(spark):
    nodes = [f"n{n:04d}" for n in range(1500)]
    random.Random(5).shuffle(nodes)
    chain = nodes[:900]
    star = nodes[900:1490]
    isolated = nodes[1490:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star)]
    edges_df = make_df(spark, edges * 2, "a string, b string").repartition(8)
    labels_df = label_components(
        make_df(spark, list(zip(nodes)), "node string"), edges_df
    )
    components = [chain, star, *zip(isolated)]
    assert_same_rows(
        labels_df,
        [
            (node, min(component), len(component))
            for component in components
            for node in component
        ],
    )


@pytest.mark.parametrize("small_set", [1, 4, 1000])
def test_neighbour_counts_are_exact_for_any_small_set_threshold(spark, small_set):
    rng = random.Random(2)
    files = [f"{n}.csv" for n in range(60)]
    file_sets = [
        files[:40],
        files[:40],
        files[30:50],
        *(rng.sample(files[:58], rng.randint(1, 6)) for _ in range(25)),
    ]
    rows = [
        (datetime(2025, 1, 1) + timedelta(n), "a", "1", f, "")
        for n, file_set in enumerate(file_sets)
        for f in file_set
    ]
    source_files_df = make_df(spark, list(zip(files)), "source_file string")
    groups_df = group_overlapping_files(
        source_files_df, make_readings_df(spark, rows), small_set
    )
    neighbour_counts = Counter(
        a
        for a, _ in {
            (a, b)
            for file_set in file_sets
            for a in file_set
            for b in file_set
            if a != b
        }
    )
    assert_same_rows(
        groups_df.select("source_file", "n_neighbours"),
        [(file, neighbour_counts[file]) for file in files],
    )


def test_reading_history_with_hot_keys_matches_sql(spark, handmade_site):
    snapshot = Snapshot(spark, handmade_site)
    history_df = build_reading_history(
        snapshot.stored(), parse_staged(snapshot.staged()), hot_key_rows=4
    )
    assert "Join" in get_executed_plan(history_df)
    assert_matches_sql(history_df, handmade_site, READING_HISTORY_SQL)


@pytest.mark.parametrize(("hot_key_rows", "n_tasks"), [(100, 8), (10**6, 1)])
def test_salted_join_distributes_hot_key_across_tasks(
    spark, configure, hot_key_rows, n_tasks
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    times = [datetime(2025, 1, 1) + timedelta(n) if n % 3 else None for n in range(900)]
    value_by_time = {time: n for n, time in enumerate(times[:450])}
    skewed_df = make_df(
        spark,
        [(time, "a", n) for n, time in enumerate(times)],
        f"{KEY_COLUMNS}, n long",
    )
    lookup_df = make_df(
        spark,
        [(time, "a", value) for time, value in value_by_time.items()],
        f"{KEY_COLUMNS}, fact long",
    )
    joined_df = join_by_key(skewed_df, lookup_df, salt("n"), "left", hot_key_rows)
    rows_with_partition = collect_rows(
        joined_df.withColumn("task", F.spark_partition_id())
    )
    assert Counter(row[:-1] for row in rows_with_partition) == {
        (time, "a", n, value_by_time.get(time)): 1 for n, time in enumerate(times)
    }
    assert len({row[-1] for row in rows_with_partition if row[0] is None}) == n_tasks


def test_duplicate_conflicts_with_hot_keys_match_sql(spark, handmade_site):
    conflicts_df = find_duplicate_conflicts(
        parse_staged(Snapshot(spark, handmade_site).staged()), hot_key_rows=3
    )
    assert "Union" in get_executed_plan(conflicts_df)
    assert_matches_sql(conflicts_df, handmade_site, DUPLICATE_CONFLICTS_SQL)


def test_hot_key_handling_does_not_change_reconciliation(
    spark, handmade_site, monkeypatch
):
    snapshot = Snapshot(spark, handmade_site)
    expected = collect_rows(
        folder.reconcile_exports(snapshot.inbox(), snapshot.stored())
    )
    monkeypatch.setattr(folder, "join_by_key", partial(join_by_key, hot_key_rows=1))
    assert_same_rows(
        folder.reconcile_exports(snapshot.inbox(), snapshot.stored()), expected
    )

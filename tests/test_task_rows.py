"""Rows per task stay bounded as the input grows. By default, the test session runs each stage as a single task."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from gaugelake.models.partners import impute
from gaugelake.operators.sizing import TASK_BYTES_SETTING
from gaugelake.reports import folder
from gaugelake.schema import READING_COLUMNS
from gaugelake.series import outliers
from gaugelake.series.points import extract_points
from gaugelake.series.resample import resample_hourly, compute_rolling_stats
from gaugelake.series.segments import find_level_segments
from gaugelake.sources.location import Location
from gaugelake.sources.snapshot import FILES_SCHEMA, Snapshot
from gaugelake.sources.store import ReadingStore
from tests.support.rows import (
    assert_same_rows,
    make_df,
    get_executed_plan,
    make_readings_df,
)

ROWS_PER_FILE = 24
TIMES = [datetime(2025, 1, 1) + timedelta(minutes=20 * n) for n in range(160)]
ROWS = [
    (time, f"{k}<|>level<|>m", str((500 if n == 150 else n // 12) * k), "a.csv", "1")
    for n, time in enumerate(TIMES)
    for k in (1, 2, 3)
]
TASK_ROWS = len(ROWS) // 2


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("site") / "stored_readings.parquet"
    df = make_readings_df(spark, ROWS).select(*READING_COLUMNS)
    df.coalesce(1).write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(str(path))
    return path


@pytest.fixture
def small(spark, table):
    return spark.read.parquet(str(table))


@pytest.fixture
def session(spark, table):
    session = spark.newSession()
    session.conf.set(
        TASK_BYTES_SETTING,
        Location.of(table).n_bytes() * ROWS_PER_FILE // len(ROWS) // 2,
    )
    session.conf.set("spark.sql.files.maxRecordsPerFile", ROWS_PER_FILE)
    for name in (
        "leafNodeDefaultParallelism",
        "shuffle.partitions",
        "adaptive.coalescePartitions.minPartitionSize",
    ):
        session.conf.set(f"spark.sql.{name}", 1)
    return session


def enforce_task_row_limit(df):
    """Return ``df`` with a check that fails any task processing more than ``TASK_ROWS`` rows."""
    index_in_partition = F.monotonically_increasing_id() % (1 << 33)
    return df.filter(
        F.when(index_in_partition < TASK_ROWS, True).otherwise(
            F.raise_error("too many rows in one task")
        )
    )


def test_imputation_scans_in_bounded_tasks(session, table, small):
    assert_same_rows(
        impute(enforce_task_row_limit(session.read.parquet(str(table))), TIMES[100]),
        impute(small, TIMES[100]),
    )


def test_segmentation_scans_snapshot_in_bounded_tasks(session, table, small):
    stored = Snapshot(session, str(table.parent)).stored()
    assert_same_rows(
        find_level_segments(extract_points(enforce_task_row_limit(stored))),
        find_level_segments(extract_points(small)),
    )


def test_large_snapshot_is_scanned_once_and_preserves_session_config(session, table):
    original_conf = session.conf.getAll
    stored = Snapshot(session, str(table.parent)).stored()
    assert stored.sparkSession is session and session.conf.getAll == original_conf
    plan = get_executed_plan(stored.filter("item = 'x'"))
    assert plan.count("FileScan") == 1 and "EqualTo(item,x)" in plan
    assert_same_rows(stored.select(*READING_COLUMNS), ROWS)


def test_reconciliation_joins_in_bounded_tasks(session, table, monkeypatch):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    original_join = folder.join_by_key
    monkeypatch.setattr(
        folder,
        "join_by_key",
        lambda *args: enforce_task_row_limit(original_join(*args)),
    )
    lines = [
        ",1,2,3",
        ",level,level,level",
        ",m,m,m",
        *(f"{time:%Y/%m/%d %H:%M:%S},0,0,0," for time in TIMES),
    ]
    files = make_df(
        session, [("a_USER.csv", TIMES[-1], "\n".join(lines).encode())], FILES_SCHEMA
    )
    counts = folder.reconcile_exports(
        files, Snapshot(session, str(table.parent)).stored()
    )
    assert_same_rows(counts, [("a_USER.csv", 0, 0, 36, len(ROWS) - 36, False)])


def test_rolling_stats_scan_store_in_bounded_tasks(session, table, small, tmp_path):
    store = ReadingStore(session, tmp_path / "store")
    store.create(session.read.parquet(str(table)))
    assert_same_rows(
        compute_rolling_stats(
            extract_points(enforce_task_row_limit(store.read())), 3600
        ),
        compute_rolling_stats(extract_points(small), 3600),
    )


def test_typed_upsert_ranks_and_merges_in_bounded_tasks(
    session, table, tmp_path, monkeypatch
):
    store = ReadingStore(session, tmp_path / "store", "double")
    original_write = store._write
    monkeypatch.setattr(
        store, "_write", lambda df: original_write(enforce_task_row_limit(df))
    )
    store.upsert(
        enforce_task_row_limit(session.read.parquet(str(table))), months={(2025, 1)}
    )
    assert_same_rows(
        store.read().select(*READING_COLUMNS),
        [(*row[:2], float(row[2]), *row[3:]) for row in ROWS],
    )


def test_hourly_stats_scan_snapshot_in_bounded_tasks(session, table, small):
    stored = Snapshot(session, str(table.parent)).stored()
    assert_same_rows(
        resample_hourly(extract_points(enforce_task_row_limit(stored))),
        resample_hourly(extract_points(small)),
    )


@pytest.mark.parametrize("is_gathered", [False, True])
def test_hourly_stats_aggregate_low_frequency_series_in_bounded_tasks(
    session, table, is_gathered
):
    hourly_readings = session.read.parquet(str(table)).withColumn(
        "item", F.concat(F.minute("reading_time"), "item")
    )
    points = extract_points(hourly_readings)
    hourly_stats = resample_hourly(points.repartition(1) if is_gathered else points)
    expected = [
        (f"{time.minute}{item}", time.replace(minute=0), 1, *[float(value)] * 5)
        for time, item, value, *_ in ROWS
    ]
    assert_same_rows(enforce_task_row_limit(hourly_stats), expected)


def test_outlier_medians_are_computed_in_bounded_tasks(session, table, monkeypatch):
    original_quantiles = outliers.exact_quantiles
    monkeypatch.setattr(
        outliers,
        "exact_quantiles",
        lambda points, *args: original_quantiles(enforce_task_row_limit(points), *args),
    )
    actual = outliers.find_robust_outliers(
        extract_points(session.read.parquet(str(table)))
    )
    assert_same_rows(
        actual.select("reading_time", "reading_number"),
        [(TIMES[150], 500.0 * k) for k in (1, 2, 3)],
    )

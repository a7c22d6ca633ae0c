"""Large inputs use more partitions and return the same rows. A tiny task size simulates a large table."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from gaugelake.models import partners
from gaugelake.models.day_shapes import compute_day_shapes
from gaugelake.models.forecast import with_lags
from gaugelake.operators.lookup import BROADCAST_LIMIT_SETTING
from gaugelake.operators.merge import (
    first_row_per_reading,
    latest_first_order,
    current_rows,
    merge_latest,
)
from gaugelake.operators.sizing import TASK_BYTES_SETTING, n_tasks, sized_partitions
from gaugelake.plans.export import export_wide
from gaugelake.schema import READING_COLUMNS
from gaugelake.series import correlation
from gaugelake.series.continuity import constant_stretches, forward_fill
from gaugelake.series.points import collect_daily_series, extract_points
from gaugelake.series.resample import (
    interpolate_grid,
    resample_hourly,
    compute_rolling_stats,
)
from gaugelake.series.segments import find_level_segments
from gaugelake.sources.location import Location
from gaugelake.sources.store import ReadingStore
from gaugelake.workspace import ScratchFolder, materialize
from tests.support import plain
from tests.support.rows import (
    assert_same_rows,
    get_executed_plan,
    make_readings_df,
    collect_rows,
    get_shuffled_columns,
)

N_TASKS = 11
TIMES = [datetime(2025, 1, 1, 22) + timedelta(seconds=90 * n) for n in range(160)]
ROWS = [
    *(
        (time, item, str(n // 12 * k), "a.csv", "1")
        for n, time in enumerate(TIMES)
        for k, item in enumerate("abc", 1)
    ),
    *((time, "b", None, "b.csv", "2") for time in TIMES[::50]),
    *((None, "a", str(n), "a.csv", "1") for n in range(40)),
]
SHUFFLE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("sizing") / "readings")
    make_readings_df(spark, ROWS).select(*READING_COLUMNS).coalesce(1).write.parquet(
        path
    )
    return path


@pytest.fixture
def small(spark, table):
    return spark.read.parquet(table)


@pytest.fixture
def large(spark, table):
    session = spark.newSession()
    session.conf.set(TASK_BYTES_SETTING, Location.of(table).n_bytes() // N_TASKS + 1)
    return session.read.parquet(table)


def assert_partitions_scale_with_input(transform, small_df, large_df, n_shuffles):
    """Assert that no sort precedes the first shuffle, the initial shuffles are sized to the input, and results match."""
    plan = get_executed_plan(transform(large_df))
    assert "Sort" not in plan.rpartition("Exchange")[2]
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", plan
    )
    assert partition_counts[-n_shuffles:] == [str(n_tasks(large_df))] * n_shuffles
    assert_same_rows(transform(large_df), transform(small_df))


def test_task_count_scales_with_input_file_size(spark, small, large):
    assert n_tasks(small) is None and n_tasks(spark.range(5)) is None
    assert n_tasks(extract_points(large)) == max(
        N_TASKS, spark.sparkContext.defaultParallelism
    )


def test_hot_key_is_still_reduced_before_shuffle(large):
    deduplicated = first_row_per_reading(large, latest_first_order(), hot_key_rows=20)
    assert (
        "WindowGroupLimit" in get_executed_plan(deduplicated).rpartition("Exchange")[2]
    )
    assert_same_rows(deduplicated, [row[:5] for row in plain.get_current_rows(ROWS)])


def test_sizing_respects_and_restores_session_config(large):
    conf = large.sparkSession.conf
    conf.set(SHUFFLE_SETTING, "1g")
    original_conf = conf.getAll
    with sized_partitions(large):
        assert (
            conf.get(SHUFFLE_SETTING),
            conf.get("spark.sql.files.minPartitionNum"),
        ) == ("1g", str(n_tasks(large)))
    assert conf.getAll == original_conf


def test_partner_predictions_are_not_shuffled_when_fits_exceed_broadcast_limit(
    large, monkeypatch
):
    large.sparkSession.conf.unset(TASK_BYTES_SETTING)
    large.sparkSession.conf.set(BROADCAST_LIMIT_SETTING, "0")
    large.sparkSession.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    points = materialize(extract_points(large))
    shuffles_by_step = []
    model = partners.PartnerModel.fit(points, n_predictors=1)
    monkeypatch.setattr(
        partners,
        "materialize",
        lambda df: shuffles_by_step.append(get_shuffled_columns(df)) or materialize(df),
    )
    estimated = collect_rows(model.estimate(points).select("actual", "estimate"))
    assert shuffles_by_step[0] and not any(
        "reading_time" in columns for columns in shuffles_by_step[0]
    )
    assert len(estimated) == points.count()
    assert all(
        estimate == pytest.approx(actual, abs=1e-9) for actual, estimate in estimated
    )


def test_export_shuffles_individual_cells_only_for_ranking(
    large, monkeypatch, tmp_path
):
    shuffles, original_table = [], ScratchFolder.table

    def record_shuffles(scratch, df, **options):
        shuffles.extend(get_shuffled_columns(df))
        return original_table(scratch, df, **options)

    monkeypatch.setattr(ScratchFolder, "table", record_shuffles)
    export_wide(large, tmp_path)
    assert sum("reading_time" in columns for columns in shuffles) == 1
    cells = (
        f"{n // 12},{n // 12 * 2 if n % 50 else ''},{n // 12 * 3}"
        for n in range(len(TIMES))
    )
    body = [f"{time:%Y/%m/%d %H:%M:%S},{line}," for time, line in zip(TIMES, cells)]
    assert next(tmp_path.glob("*_a.csv")).read_text().splitlines() == [
        ",a,b,c",
        ",,,",
        ",,,",
        *body,
    ]


def test_constant_stretches_partitions_scale_with_input(small, large):
    assert_partitions_scale_with_input(constant_stretches, small, large, n_shuffles=2)


def test_day_shapes_partitions_scale_with_input(small, large):
    assert_partitions_scale_with_input(
        lambda df: compute_day_shapes(extract_points(df)), small, large, n_shuffles=2
    )


def test_current_rows_partitions_scale_with_input(small, large):
    assert_partitions_scale_with_input(current_rows, small, large, n_shuffles=1)


def test_daily_series_partitions_scale_with_input(small, large):
    assert_partitions_scale_with_input(
        lambda df: collect_daily_series(extract_points(df)), small, large, n_shuffles=2
    )


def test_lag_partitions_scale_with_input(small, large):
    assert_partitions_scale_with_input(
        lambda df: with_lags(extract_points(df)), small, large, n_shuffles=2
    )


def test_interpolation_partitions_scale_with_input(small, large):
    assert_partitions_scale_with_input(
        lambda df: interpolate_grid(extract_points(df)), small, large, n_shuffles=2
    )


def test_correlation_block_series_partitions_scale_with_input(
    small, large, monkeypatch
):
    monkeypatch.setattr(
        correlation,
        "materialize",
        lambda df, **_: df.select("item", F.explode("seconds")),
    )
    assert_partitions_scale_with_input(
        lambda df: correlation._collect_block_series(extract_points(df)),
        small,
        large,
        n_shuffles=2,
    )


def test_segmentation_partitions_scale_with_input(small, large):
    assert_partitions_scale_with_input(
        lambda df: find_level_segments(extract_points(df)), small, large, n_shuffles=2
    )


def test_large_month_partition_is_written_by_multiple_tasks(large, tmp_path):
    store = ReadingStore(large.sparkSession, tmp_path / "store")
    store.create(current_rows(large))
    assert len(list(tmp_path.glob("store/year=2025/month=1/*.parquet"))) > 1
    assert_same_rows(
        store.read().select(*READING_COLUMNS),
        [row[:5] for row in plain.get_current_rows(ROWS)],
    )


def test_rolling_stats_partitions_scale_with_input(small, large):
    assert_partitions_scale_with_input(
        lambda df: compute_rolling_stats(extract_points(df)), small, large, n_shuffles=2
    )


def test_hourly_stats_partitions_scale_with_input(small, large):
    assert_partitions_scale_with_input(
        lambda df: resample_hourly(extract_points(df)), small, large, n_shuffles=1
    )


def test_hourly_aggregation_reuses_deduplication_shuffle(large):
    assert get_shuffled_columns(resample_hourly(extract_points(large))) == [
        list(READING_COLUMNS)
    ]


def test_forward_fill_partitions_scale_with_input(small, large):
    assert_partitions_scale_with_input(forward_fill, small, large, n_shuffles=2)


def test_merge_partitions_scale_with_input(small, large):
    def merge_updates(df):
        return merge_latest(
            df, df.filter("item = 'c'").withColumn("reading_value", F.lit("new"))
        )

    assert_partitions_scale_with_input(merge_updates, small, large, n_shuffles=1)

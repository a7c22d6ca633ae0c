"""Tests for streaming recovery after failures and restarts."""

import os
from datetime import UTC, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from gaugelake import ReadingStore
from gaugelake.cli import main
from gaugelake.sources.snapshot import LINES_SCHEMA, STAGED_SCHEMA
from gaugelake.streaming.distinct import DistinctReadings
from gaugelake.streaming.lines import LineStreamReadings
from gaugelake.streaming.loads import upsert_arriving_rows
from gaugelake.streaming.monitors import LatestValues, RecordingRuns, WindowStatistics
from gaugelake.streaming.runner import start
from gaugelake.streaming.tables import DoubleBufferedTable
from tests.support.handmade import make_archive, make_export, write_folder
from tests.support.rows import assert_same_rows, make_df, collect_rows


def time_at_minute(minute):
    return datetime(2025, 3, 9, 2, minute)


def staged(seq_no, minute, value):
    return seq_no, f"2025/3/9 2:{minute}:0", "a", value, f"{seq_no}.csv", "stamp"


MICRO_BATCHES = [
    [staged(5, 0, "1"), staged(6, 20, "2")],
    [staged(1, 20, "4"), staged(7, 0, "1"), staged(8, 9, None)],
]


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Run batches through a job. Each fails once after ``method_name`` has written its output, and is then replayed."""

    def run_batches(batches, schema, job, target_class, method_name):
        def run_stream():
            stream = spark.readStream.schema(schema).parquet(str(tmp_path / "feed"))
            start(spark, job(stream), tmp_path / "checkpoint").awaitTermination()

        def fail_after_write(*args, write=getattr(target_class, method_name)):
            write(*args)
            raise RuntimeError("stopped")

        for rows in batches:
            make_df(spark, rows, schema).write.parquet(str(tmp_path / "feed"), "append")
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped"
            ):
                patch.setattr(target_class, method_name, fail_after_write)
                run_stream()
            run_stream()

    return run_batches


@pytest.mark.parametrize(
    ("monitor", "wanted"),
    [
        (
            DistinctReadings,
            [
                (time_at_minute(0), "a", "1"),
                (time_at_minute(9), "a", None),
                (time_at_minute(20), "a", "2"),
                (time_at_minute(20), "a", "4"),
            ],
        ),
        (
            WindowStatistics,
            [
                ("a", time_at_minute(0), 3, 1, 2, 1.0, 1.0, 1.0),
                ("a", time_at_minute(20), 2, 0, 2, 2.0, 4.0, 3.0),
            ],
        ),
        (LatestValues, [("a", time_at_minute(20), "4", "1.csv", "stamp", 4)]),
        (RecordingRuns, [("a", time_at_minute(0), time_at_minute(20), 5, 4)]),
    ],
)
def test_monitor_is_idempotent_on_batch_replay(spark, tmp_path, feed, monitor, wanted):
    table = monitor(spark, tmp_path / "table")
    assert table.read().isEmpty()
    feed(MICRO_BATCHES, STAGED_SCHEMA, table.follow, monitor, "write")
    assert_same_rows(table.read(), wanted)


def test_upsert_keeps_lowest_sequence_number_across_replays_and_compactions(
    spark, tmp_path, feed
):
    store = ReadingStore(spark, tmp_path / "store")
    job = partial(
        upsert_arriving_rows, store_dir=store.folder, rejects_dir=tmp_path / "rejects"
    )
    for rows in MICRO_BATCHES[::-1]:
        feed([rows], STAGED_SCHEMA, job, ReadingStore, "upsert")
        store.compact()
    expected = [
        (time_at_minute(0), "5.csv"),
        (time_at_minute(9), "8.csv"),
        (time_at_minute(20), "1.csv"),
    ]
    assert_same_rows(store.read().select("reading_time", "source_file"), expected)


def test_line_is_buffered_until_its_header_arrives(spark, tmp_path, feed):
    table = LineStreamReadings(spark, tmp_path / "table")
    batches = [
        [("f", 5, "2025/3/9 2:0:0,early"), ("f", 1, ",1")],
        [("f", 2, ",a"), ("f", 3, ",u")],
        [("f", 4, ",late")],
    ]
    feed(batches, LINES_SCHEMA, table.follow, DoubleBufferedTable, "write")
    assert_same_rows(
        table.read(),
        [
            ("f", 4, 2, None, "1<|>a<|>u", "late"),
            ("f", 5, 2, time_at_minute(0), "1<|>a<|>u", "early"),
        ],
    )
    assert table.held.read().isEmpty()
    assert collect_rows(table.headers.read()) == [("f", ["1<|>a<|>u"], 1)]


@pytest.mark.parametrize("monitor", [WindowStatistics, RecordingRuns])
def test_small_batch_rewrites_only_affected_months_and_leaves_no_stale_versions(
    spark, tmp_path, monitor
):
    table = monitor(spark, tmp_path / "table")
    january_listings = []
    times = [
        "2025/1/31 23:55:0",
        "2025/2/1 0:11:0",
        "2025/2/1 0:1:0",
        "2025/2/1 0:12:0",
    ]
    for batch in (times[:2], times[2:]):
        batch_df = make_df(
            spark,
            [(1, time, "a", "1", "a.csv", "stamp") for time in batch],
            STAGED_SCHEMA,
        )
        batch_df.write.parquet(str(tmp_path / "feed"), "append")
        stream = spark.readStream.schema(STAGED_SCHEMA).parquet(str(tmp_path / "feed"))
        start(spark, table.follow(stream), tmp_path / "checkpoint").awaitTermination()
        january_listings.append(
            sorted((tmp_path / "table/year=2025/month=1").iterdir())
        )
    assert january_listings[0] == january_listings[1]
    assert (table.table.read().count(), table.read().count()) == (
        (2, 1) if monitor is RecordingRuns else (3, 3)
    )


def test_watch_resumes_with_unprocessed_files(spark, tmp_path):
    inbox = tmp_path / "in box"
    store = ReadingStore(spark, tmp_path / "store")

    def ingest_files(day, files):
        write_folder(inbox, files)
        for name in files:
            os.utime(
                inbox / name, (0, datetime(2025, 4, day, tzinfo=UTC).timestamp() + 0.25)
            )
        assert (
            main(
                [
                    "watch",
                    *map(
                        str,
                        [
                            inbox,
                            store.folder,
                            tmp_path / "checkpoint",
                            tmp_path / "faults",
                        ],
                    ),
                ]
            )
            == 0
        )
        return collect_rows(
            store.read().select("reading_value", "source_file", "created_at")
        )

    initial_rows = [("1", "a+ 100%_USER.csv", "2025-04-20T00:00:00.250000")]
    assert (
        ingest_files(
            20,
            {
                "a+ 100%_USER.csv": make_export(",1,"),
                "0/below_USER.csv": make_export(",0,"),
            },
        )
        == initial_rows
    )
    assert (
        ingest_files(
            1, {"older_USER.csv": make_export(",2,"), "broken.zip": b"made-up junk"}
        )
        == initial_rows
    )
    updated_rows = [("3", "b.csv", "2025-04-21T00:00:00.250000")]
    assert (
        ingest_files(21, {"card.zip": make_archive(("USER/b.csv", make_export(",3,")))})
        == updated_rows
    )
    hidden_file_rows = [("4", "_a_USER.csv", "2025-04-22T00:00:00.250000")]
    assert ingest_files(22, {"_a_USER.csv": make_export(",4,")}) == hidden_file_rows
    store.compact()
    assert (
        ingest_files(22, {"later in order_USER.csv": make_export(",5,")})
        == hidden_file_rows
    )
    faults = spark.read.parquet(str(tmp_path / "faults"))
    assert collect_rows(faults.select("file_path", "run")) == [
        ("broken.zip", "batch-1")
    ]

"""Streaming queries that replay a snapshot table in micro-batches, with restarts in between."""

from pyspark.sql import DataFrame, SparkSession

from gaugelake.operators.merge import current_rows
from gaugelake.queries.terms import COMMON_CTES_SQL
from gaugelake.sources.snapshot import Snapshot, create_store, restore_store
from gaugelake.streaming.distinct import DistinctReadings
from gaugelake.streaming.lines import LineStreamReadings
from gaugelake.streaming.loads import load_arriving_files, upsert_arriving_rows
from gaugelake.streaming.monitors import LatestValues, RecordingRuns, WindowStatistics
from gaugelake.streaming.runner import replay_as_stream
from gaugelake.workspace import new_folder


def stream_folder_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert each incoming export or archive into a new store."""
    store = create_store(spark)
    quarantine_folder = new_folder(spark, "quarantine")
    replay_as_stream(
        Snapshot(spark, sf_dir).inbox(),
        lambda files: load_arriving_files(files, store.folder, quarantine_folder),
    )
    return store.read()


def stream_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert a stream of staged rows into the existing store. The result matches a single batch merge."""
    snapshot = Snapshot(spark, sf_dir)
    rejects_folder = new_folder(spark, "rejects")
    store = restore_store(current_rows(snapshot.stored()))
    replay_as_stream(
        snapshot.staged(),
        lambda rows: upsert_arriving_rows(rows, store.folder, rejects_folder),
    )
    return store.read()


def stream_lines_to_long(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unpivot a stream of export lines to long format, handling lines that arrive before their header."""
    table = LineStreamReadings(spark, new_folder(spark, "shipped-readings"))
    replay_as_stream(Snapshot(spark, sf_dir).lines(), table.follow)
    return table.read()


def stream_distinct_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate streamed readings on (time, item, value), so that corrected values are preserved."""
    table = DistinctReadings(spark, new_folder(spark, "distinct-readings"))
    replay_as_stream(Snapshot(spark, sf_dir).staged(), table.follow)
    return table.read()


DISTINCT_READINGS_SQL = f"""{COMMON_CTES_SQL}
SELECT DISTINCT reading_time, item, reading_value FROM staged WHERE reading_time IS NOT NULL
"""


def stream_window_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain counts and value statistics per item over ten-minute tumbling event-time windows."""
    table = WindowStatistics(spark, new_folder(spark, "window-statistics"))
    replay_as_stream(Snapshot(spark, sf_dir).staged(), table.follow)
    return table.read()


WINDOW_STATISTICS_SQL = f"""{COMMON_CTES_SQL}
SELECT item, time_bucket(INTERVAL 10 MINUTES, reading_time) AS window_start, count(*) AS n_rows,
       count(*) - count(reading_value) AS n_null, count(reading_number) AS n_numeric,
       min(reading_number) AS min_value, max(reading_number) AS max_value, avg(reading_number) AS mean_value
FROM staged WHERE reading_time IS NOT NULL GROUP BY 1, 2
"""


def stream_latest_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a live table of each item's latest non-null value."""
    table = LatestValues(spark, new_folder(spark, "latest-values"))
    replay_as_stream(Snapshot(spark, sf_dir).staged(), table.follow)
    return table.read()


LATEST_VALUES_SQL = f"""{COMMON_CTES_SQL}
SELECT item, reading_time, reading_value, source_file, created_at, count(*) OVER (PARTITION BY item) AS n_rows
FROM staged WHERE reading_time IS NOT NULL AND reading_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item ORDER BY reading_time DESC, created_at DESC, seq_no) = 1
"""


def stream_recording_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each item's readings into continuous recording runs, merging runs when late rows close a gap."""
    table = RecordingRuns(spark, new_folder(spark, "recording-runs"))
    replay_as_stream(Snapshot(spark, sf_dir).staged(), table.follow)
    return table.read()


RECORDING_RUNS_SQL = f"""{COMMON_CTES_SQL},
marked AS (
    SELECT *, coalesce(epoch(reading_time - lag(reading_time) OVER w) >= 900, true) AS is_start
    FROM staged WHERE reading_time IS NOT NULL WINDOW w AS (PARTITION BY item ORDER BY reading_time)
)
SELECT item, min(reading_time) AS run_start, max(reading_time) AS run_end,
       count(*) AS n_rows, count(reading_value) AS n_values
FROM (SELECT *, sum(is_start::INT) OVER (PARTITION BY item ORDER BY reading_time) AS run FROM marked)
GROUP BY item, run
"""

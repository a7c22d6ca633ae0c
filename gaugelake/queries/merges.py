"""Queries that deduplicate staged rows and merge them into the store."""

from pyspark.sql import DataFrame, SparkSession

from gaugelake.functions.times import month_columns
from gaugelake.operators.merge import (
    build_change_feed,
    current_rows,
    deduplicate,
    merge_latest,
)
from gaugelake.operators.ordering import number_rows
from gaugelake.plans import staged
from gaugelake.plans.maintenance import DailySummary
from gaugelake.queries.terms import (
    MONTH_COLUMNS_SQL,
    IS_LATEST_SQL,
    READING_COLUMNS_SQL,
    COMMON_CTES_SQL,
    UPSERTED_SQL,
)
from gaugelake.reports import duplicates, history
from gaugelake.schema import KEY_COLUMNS, READING_COLUMNS
from gaugelake.sources.snapshot import Snapshot, create_store, restore_store
from gaugelake.workspace import new_folder

AS_OF_TIMESTAMP = "2025-03-15T00:00:00"


def normalize_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the staged rows, keep the first per (time, item) key, and assign row numbers in key order."""
    return number_rows(
        staged.normalize(staged.validate_staged(Snapshot(spark, sf_dir).staged())),
        KEY_COLUMNS,
        "row_no",
    )


NORMALIZE_BATCH_SQL = f"""{COMMON_CTES_SQL}
SELECT {READING_COLUMNS_SQL}, {MONTH_COLUMNS_SQL}, row_number() OVER (ORDER BY reading_time NULLS FIRST, item) AS row_no FROM batch
"""


def dedup_keep_last(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse and deduplicate the staged rows, keeping the last per (time, item) key."""
    return staged.normalize(
        staged.parse_staged(Snapshot(spark, sf_dir).staged()), keep="last"
    )


DEDUP_KEEP_LAST_SQL = f"""{COMMON_CTES_SQL}
SELECT {READING_COLUMNS_SQL}, {MONTH_COLUMNS_SQL} FROM staged
QUALIFY row_number() OVER (PARTITION BY reading_time, item ORDER BY seq_no DESC) = 1
"""


def duplicate_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the staged keys with conflicting values, along with the first and last value of each."""
    return duplicates.find_duplicate_conflicts(
        staged.parse_staged(Snapshot(spark, sf_dir).staged())
    )


DUPLICATE_CONFLICTS_SQL = f"""{COMMON_CTES_SQL}
SELECT reading_time, item, count(*) AS n_rows, count(DISTINCT [reading_value]) AS n_values,
       count(DISTINCT source_file) AS n_files,
       first(reading_value ORDER BY seq_no) AS first_reading, first(source_file ORDER BY seq_no) AS first_file,
       last(reading_value ORDER BY seq_no) AS last_reading, last(source_file ORDER BY seq_no) AS last_file
FROM staged GROUP BY reading_time, item HAVING n_values > 1
"""


def overlapping_file_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the source files that overlap, directly or transitively, and so must be reloaded together."""
    staged_df = Snapshot(spark, sf_dir).staged()
    return duplicates.group_overlapping_files(
        staged_df, staged.parse_timestamped_rows(staged_df)
    )


OVERLAPPING_FILE_GROUPS_SQL = f"""{COMMON_CTES_SQL},
links AS (
    SELECT DISTINCT a.source_file, b.source_file AS other
    FROM staged a JOIN staged b USING (reading_time, item)
    WHERE a.reading_value IS NOT NULL AND b.reading_value IS NOT NULL AND a.source_file <> b.source_file
),
reach(source_file, other) AS (
    SELECT source_file, source_file FROM staged_readings
    UNION SELECT reach.source_file, links.other FROM reach JOIN links ON reach.other = links.source_file
)
SELECT source_file, (SELECT count(*) FROM links WHERE links.source_file = reach.source_file) AS n_neighbours,
       min(other) AS group_file, count(DISTINCT other) AS group_size
FROM reach GROUP BY source_file
"""


def merge_into_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the staged rows, resolving conflicts by latest load timestamp, and return the store's contents."""
    snapshot = Snapshot(spark, sf_dir)
    store = restore_store(snapshot.stored())
    staged.merge_into_store(staged.validate_staged(snapshot.staged()), store)
    return store.read()


MERGED_STORE_SQL = f"{COMMON_CTES_SQL} SELECT {READING_COLUMNS_SQL}, {MONTH_COLUMNS_SQL} FROM pooled QUALIFY {IS_LATEST_SQL}"


def merge_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the inserts, updates, timestamp refreshes and stale rows that merging the staged batch would produce."""
    snapshot = Snapshot(spark, sf_dir)
    return build_change_feed(snapshot.stored(), staged.parse_staged(snapshot.staged()))


MERGE_CHANGE_FEED_SQL = f"""{COMMON_CTES_SQL}
SELECT b.reading_time, b.item,
       CASE WHEN c.item IS NULL THEN 'insert' WHEN c.created_at > b.created_at THEN 'stale'
            WHEN c.reading_value IS NOT DISTINCT FROM b.reading_value THEN 'refresh' ELSE 'update' END AS change,
       c.reading_value AS old_value, b.reading_value AS new_value,
       c.created_at AS old_created_at, b.created_at AS new_created_at
FROM batch b LEFT JOIN current_rows c ON b.reading_time IS NOT DISTINCT FROM c.reading_time AND b.item = c.item
"""


def upsert_touched_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the staged batch, rewriting only the affected month partitions, and return row counts per month."""
    snapshot = Snapshot(spark, sf_dir)
    return staged.upsert_with_counts(
        staged.parse_staged(snapshot.staged()),
        restore_store(current_rows(snapshot.stored())),
    )


UPSERT_TOUCHED_MONTHS_SQL = f"""
WITH outcomes AS (
    SELECT reading_time, change FROM ({MERGE_CHANGE_FEED_SQL})
    UNION ALL SELECT reading_time, 'before' FROM (SELECT DISTINCT reading_time, item FROM stored_readings)
)
SELECT {MONTH_COLUMNS_SQL}, bool_or(change <> 'before') AS touched, count(*) FILTER (change = 'before') AS n_before,
       count(*) FILTER (change = 'insert') AS n_inserted,
       count(*) FILTER (change IN ('update', 'refresh')) AS n_replaced,
       count(*) FILTER (change = 'stale') AS n_stale, n_before + n_inserted AS n_after
FROM outcomes GROUP BY 1, 2
"""


def store_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a separate point-in-time store from the loads before ``AS_OF_TIMESTAMP`` and return its contents."""
    snapshot = Snapshot(spark, sf_dir)
    as_of_store = create_store(spark)
    as_of_store.replace(
        staged.get_state_as_of(
            snapshot.stored(), staged.parse_staged(snapshot.staged()), AS_OF_TIMESTAMP
        )
    )
    return as_of_store.read()


STORE_AS_OF_SQL = f"""{COMMON_CTES_SQL}
SELECT {READING_COLUMNS_SQL}, {MONTH_COLUMNS_SQL} FROM pooled WHERE created_at < '{AS_OF_TIMESTAMP}' QUALIFY {IS_LATEST_SQL}
"""


def reading_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each reading's value history (SCD Type 2), with validity intervals based on load timestamps."""
    snapshot = Snapshot(spark, sf_dir)
    return history.build_reading_history(
        snapshot.stored(), staged.parse_staged(snapshot.staged())
    )


READING_HISTORY_SQL = f"""{COMMON_CTES_SQL},
loads AS (
    SELECT * FROM pooled
    QUALIFY row_number() OVER (PARTITION BY reading_time, item, created_at
                               ORDER BY seq_no NULLS LAST, source_file DESC, reading_value DESC NULLS LAST) = 1
),
starts AS (
    SELECT * FROM loads WINDOW by_load AS (PARTITION BY reading_time, item ORDER BY created_at)
    QUALIFY row_number() OVER by_load = 1 OR reading_value IS DISTINCT FROM lag(reading_value) OVER by_load
)
SELECT reading_time, item, (row_number() OVER by_load)::INT AS version_no, reading_value, source_file,
       created_at AS valid_from, lead(created_at) OVER by_load AS valid_to
FROM starts WINDOW by_load AS (PARTITION BY reading_time, item ORDER BY created_at)
"""


def refresh_daily_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the daily summary, merge the staged batch, and refresh the summary for the affected days."""
    snapshot = Snapshot(spark, sf_dir)
    summary = DailySummary(spark, new_folder(spark, "summary"))
    summary.build(current_rows(snapshot.stored()))
    batch_df = staged.parse_timestamped_rows(snapshot.staged())
    merged_df = merge_latest(snapshot.stored(), deduplicate(batch_df)).select(
        *READING_COLUMNS, *month_columns()
    )
    summary.refresh(merged_df, batch_df)
    return summary.read().select(*summary.schema.names)


DAILY_SUMMARY_SQL = f"""{COMMON_CTES_SQL}
SELECT item, reading_time::DATE AS reading_date, count(*) AS n_rows, count(reading_number) AS n_numeric,
       min(reading_number) AS min_value, max(reading_number) AS max_value, avg(reading_number) AS mean_value
FROM ({UPSERTED_SQL}) WHERE reading_time IS NOT NULL GROUP BY 1, 2
"""

"""Queries that write, maintain, profile and export the store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugelake.operators.merge import current_rows
from gaugelake.operators.months import with_month
from gaugelake.plans import maintenance
from gaugelake.plans.export import export_wide
from gaugelake.plans.renames import unify_items
from gaugelake.plans.staged import parse_timestamped_rows
from gaugelake.queries.terms import (
    MONTH_COLUMNS_SQL,
    READING_COLUMNS_SQL,
    COMMON_CTES_SQL,
)
from gaugelake.reports import items, sketches
from gaugelake.reports import store as reports
from gaugelake.schema import KEY_COLUMNS
from gaugelake.sources.snapshot import Snapshot, create_store, restore_store
from gaugelake.workspace import new_folder

RANGE_START = datetime(2024, 12, 15)
RANGE_END = datetime(2025, 2, 10)
RETENTION_CUTOFF = datetime(2023, 7, 15)

ITEM_FIELDS_SQL = r"""
CASE WHEN item LIKE '%<|>%<|>%' THEN split_part(item, '<|>', 1) END AS item_id,
CASE WHEN item LIKE '%<|>%<|>%' THEN split_part(item, '<|>', 2) END AS item_name,
CASE WHEN item LIKE '%<|>%<|>%' THEN array_to_string(string_split(item, '<|>')[3:], '<|>') END AS item_unit"""


def write_partitioned_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all stored rows partitioned by year and month, read them back, and summarize each partition."""
    store = create_store(spark)
    store.replace(Snapshot(spark, sf_dir).stored())
    return reports.summarize_months(store.read())


MONTH_OVERVIEW_SQL = f"""
SELECT {MONTH_COLUMNS_SQL}, count(*) AS n_rows, count(DISTINCT item) AS n_items, count(reading_value) AS n_values,
       count(DISTINCT source_file) AS n_files, min(reading_time) AS first_time, max(reading_time) AS last_time,
       max(created_at) AS last_created_at
FROM stored_readings GROUP BY 1, 2
"""


def current_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest row per (time, item) key from a store that may contain duplicates."""
    return with_month(current_rows(Snapshot(spark, sf_dir).stored()))


CURRENT_READINGS_SQL = f"{COMMON_CTES_SQL} SELECT {READING_COLUMNS_SQL}, {MONTH_COLUMNS_SQL} FROM current_rows"


def read_time_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read a time range from the store, pruning month partitions outside the range."""
    return restore_store(Snapshot(spark, sf_dir).stored()).read_range(
        RANGE_START, RANGE_END
    )


TIME_RANGE_SQL = f"""
SELECT {READING_COLUMNS_SQL}, {MONTH_COLUMNS_SQL} FROM stored_readings
WHERE reading_time >= '{RANGE_START}' AND reading_time < '{RANGE_END}'
"""


def expire_old_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Move readings older than ``RETENTION_CUTOFF`` to an archive store and count both stores' rows per month."""
    store = restore_store(Snapshot(spark, sf_dir).stored())
    archive = create_store(spark)
    maintenance.archive_expired_readings(store, archive, RETENTION_CUTOFF)
    return reports.summarize_retention(store.read(), archive.read())


RETENTION_OVERVIEW_SQL = f"""
SELECT {MONTH_COLUMNS_SQL}, count(*) FILTER (NOT is_old) AS n_kept, count(*) FILTER (is_old) AS n_archived,
       min(reading_time) FILTER (NOT is_old) AS first_kept
FROM (SELECT reading_time, coalesce(reading_time < '{RETENTION_CUTOFF}', false) AS is_old FROM stored_readings)
GROUP BY 1, 2
"""


def numeric_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a new store with values cast to double, separating out the non-numeric ones."""
    converted_store = maintenance.convert_to_numeric_store(
        Snapshot(spark, sf_dir).stored(), new_folder(spark, "store")
    )
    return converted_store.read().withColumnRenamed("reading_value", "reading_number")


NUMERIC_STORE_SQL = f"""{COMMON_CTES_SQL}
SELECT reading_time, item, reading_number, source_file, created_at, {MONTH_COLUMNS_SQL}
FROM current_rows WHERE reading_value IS NULL OR reading_number IS NOT NULL
"""


def export_wide_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the store as reloadable wide-format CSV files and return their lines."""
    return export_wide(Snapshot(spark, sf_dir).stored(), new_folder(spark, "exports"))


WIDE_EXPORT_LINES_SQL = rf"""{COMMON_CTES_SQL},
cells AS (
    SELECT *, regexp_replace(reading_value, '[\r\n]', ' ', 'g') AS text FROM current_rows WHERE reading_time IS NOT NULL
),
columns AS (
    SELECT DISTINCT source_file, created_at, item, string_split(regexp_replace(item, '[,\r\n]', ' ', 'g'), '<|>') AS p
    FROM cells
),
pieces AS (
    SELECT *, unnest([1, 2, 3]) AS line_no, unnest([p[1], p[2], array_to_string(p[3:], '<|>')]) AS piece FROM columns
)
SELECT source_file, created_at, line_no::BIGINT AS line_no,
       ',' || string_agg(coalesce(piece, ''), ',' ORDER BY item) AS line_text
FROM pieces GROUP BY 1, 2, 3
UNION ALL
SELECT source_file, created_at, 3 + row_number() OVER (PARTITION BY source_file, created_at ORDER BY reading_time),
       strftime(reading_time, '%Y/%m/%d %H:%M:%S,') || string_agg(
           CASE WHEN regexp_matches(text, '[,"]') THEN '"' || replace(text, '"', '""') || '"'
                ELSE coalesce(text, '') END, ',' ORDER BY item) || ','
FROM (SELECT DISTINCT source_file, created_at, reading_time FROM cells)
JOIN columns USING (source_file, created_at) LEFT JOIN cells USING (source_file, created_at, reading_time, item)
GROUP BY source_file, created_at, reading_time
"""


def store_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit each month for duplicate keys, conflicts, nulls, spacer rows and non-numeric values."""
    return reports.audit_store(Snapshot(spark, sf_dir).stored())


STORE_AUDIT_SQL = f"""{COMMON_CTES_SQL},
keys AS (
    SELECT reading_time, item, count(*) AS n, count(DISTINCT [reading_value]) AS n_distinct,
           count(reading_value) AS n_values, count(reading_number) AS n_numbers
    FROM stored GROUP BY 1, 2
)
SELECT {MONTH_COLUMNS_SQL}, sum(n)::BIGINT AS n_rows, count(*) AS n_keys, count(*) FILTER (n > 1) AS n_repeated_keys,
       count(*) FILTER (n_distinct > 1) AS n_conflicting_keys, sum(n - n_values)::BIGINT AS n_null_values,
       sum(n_values - n_numbers)::BIGINT AS n_non_numeric,
       sum(if(starts_with(item, '<|><|>'), n, 0))::BIGINT AS n_spacer_rows
FROM keys GROUP BY 1, 2
"""


def load_lateness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the ingestion lag of each loaded file's readings."""
    return reports.compute_load_lateness(Snapshot(spark, sf_dir).stored())


LOAD_LATENESS_SQL = """
SELECT source_file, created_at, count(*) AS n_rows, count(DISTINCT date_trunc('month', reading_time)) AS n_months,
       min(lag) AS min_lag, max(lag) AS max_lag,
       count(*) FILTER (lag > 86400) AS n_late, count(*) FILTER (lag < 0) AS n_future
FROM (SELECT *, date_diff('second', reading_time, try_strptime(created_at[:19], '%Y-%m-%dT%H:%M:%S')) AS lag
      FROM stored_readings)
GROUP BY 1, 2
"""


def item_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List every item with its ID, name, unit, time range and value profile."""
    return items.build_item_catalog(Snapshot(spark, sf_dir).stored())


ITEM_CATALOG_SQL = f"""{COMMON_CTES_SQL}
SELECT item, {ITEM_FIELDS_SQL},
       count(*) AS n_rows, count(reading_value) AS n_values, count(reading_number) AS n_numeric,
       count(DISTINCT reading_value) AS n_distinct, count(DISTINCT source_file) AS n_files,
       min(reading_time) AS first_time, max(reading_time) AS last_time
FROM current_rows GROUP BY item
"""


def header_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find item IDs stored under multiple names or units."""
    return items.detect_header_drift(Snapshot(spark, sf_dir).stored())


HEADER_DRIFT_SQL = f"""
WITH variants AS (
    SELECT item, {ITEM_FIELDS_SQL}, min(reading_time) AS first_time, max(reading_time) AS last_time
    FROM stored_readings WHERE reading_time IS NOT NULL GROUP BY item
)
SELECT item_id, (row_number() OVER in_order)::INT AS variant_no, item, first_time, last_time,
       CASE WHEN variant_no = 1 THEN NULL WHEN item_unit = lag(item_unit) OVER in_order THEN 'name'
            WHEN item_name = lag(item_name) OVER in_order THEN 'unit' ELSE 'both' END AS changed
FROM variants WHERE item_id <> '' WINDOW in_order AS (PARTITION BY item_id ORDER BY first_time, item)
QUALIFY count(*) OVER (PARTITION BY item_id) > 1
"""


def item_families(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the stored and staged items that refer to the same sensor across header changes."""
    snapshot = Snapshot(spark, sf_dir)
    return items.find_item_families(
        snapshot.stored().select("item").union(snapshot.staged().select("item"))
    )


ITEM_FAMILIES_SQL = f"""
WITH RECURSIVE items AS (
    SELECT item, {ITEM_FIELDS_SQL} FROM (SELECT item FROM stored_readings UNION SELECT item FROM staged_readings)
),
links AS (
    SELECT a.item, b.item AS other FROM items a JOIN items b USING (item_id) WHERE item_id <> ''
    UNION SELECT a.item, b.item FROM items a JOIN items b USING (item_name) WHERE item_name <> ''
),
reach(item, other) AS (
    SELECT item, item FROM items UNION SELECT reach.item, links.other FROM reach JOIN links ON reach.other = links.item
)
SELECT item, min(other) AS family, count(*) AS family_size FROM reach GROUP BY item
"""


def unify_renamed_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rewrite the store to consolidate each renamed or renumbered sensor's history under its latest item key."""
    store = restore_store(current_rows(Snapshot(spark, sf_dir).stored()))
    unify_items(store)
    return store.read()


UNIFIED_STORE_SQL = f"""{COMMON_CTES_SQL},
items AS (SELECT item, {ITEM_FIELDS_SQL}, max(created_at) AS loaded FROM current_rows GROUP BY item),
links AS (
    SELECT a.item, b.item AS other FROM items a JOIN items b USING (item_unit, item_id) WHERE item_id <> ''
    UNION SELECT a.item, b.item FROM items a JOIN items b USING (item_unit, item_name) WHERE item_name <> ''
),
reach(item, other) AS (
    SELECT item, item FROM items UNION SELECT reach.item, links.other FROM reach JOIN links ON reach.other = links.item
),
latest AS (
    SELECT reach.item, first(other ORDER BY loaded DESC, other DESC) AS new_item
    FROM reach JOIN items ON other = items.item GROUP BY 1
)
SELECT reading_time, new_item AS item, reading_value, source_file, created_at, {MONTH_COLUMNS_SQL}
FROM current_rows JOIN latest USING (item)
QUALIFY row_number() OVER (
    PARTITION BY reading_time, new_item ORDER BY created_at DESC, source_file DESC, reading_value DESC NULLS LAST) = 1
"""


def approx_value_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each item's normal range: its 5th, 50th and 95th percentiles."""
    return sketches.estimate_value_quantiles(Snapshot(spark, sf_dir).stored())


def approx_distinct_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the post-merge counts of distinct keys, timestamps and items without running the merge."""
    snapshot = Snapshot(spark, sf_dir)
    return sketches.estimate_distinct_counts(
        snapshot.stored()
        .select(*KEY_COLUMNS)
        .union(parse_timestamped_rows(snapshot.staged()).select(*KEY_COLUMNS))
    )


def approx_frequent_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the most frequent raw values, such as states, codes and error markers."""
    return sketches.find_frequent_values(Snapshot(spark, sf_dir).stored())

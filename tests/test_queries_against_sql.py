"""Tests comparing each job that has a SQL equivalent with its result in DuckDB."""

import pytest

from gaugelake.operators.lookup import BROADCAST_LIMIT_SETTING
from gaugelake.queries import merges, series, store, streams
from tests.support.rows import assert_matches_sql

SQL_BY_QUERY = {
    merges.normalize_batch: merges.NORMALIZE_BATCH_SQL,
    merges.dedup_keep_last: merges.DEDUP_KEEP_LAST_SQL,
    merges.duplicate_conflicts: merges.DUPLICATE_CONFLICTS_SQL,
    merges.overlapping_file_groups: merges.OVERLAPPING_FILE_GROUPS_SQL,
    merges.merge_into_store: merges.MERGED_STORE_SQL,
    merges.merge_change_feed: merges.MERGE_CHANGE_FEED_SQL,
    merges.upsert_touched_months: merges.UPSERT_TOUCHED_MONTHS_SQL,
    merges.store_as_of: merges.STORE_AS_OF_SQL,
    merges.reading_history: merges.READING_HISTORY_SQL,
    merges.refresh_daily_summary: merges.DAILY_SUMMARY_SQL,
    store.write_partitioned_store: store.MONTH_OVERVIEW_SQL,
    store.current_readings: store.CURRENT_READINGS_SQL,
    store.read_time_range: store.TIME_RANGE_SQL,
    store.expire_old_readings: store.RETENTION_OVERVIEW_SQL,
    store.numeric_store: store.NUMERIC_STORE_SQL,
    store.export_wide_csv: store.WIDE_EXPORT_LINES_SQL,
    store.store_audit: store.STORE_AUDIT_SQL,
    store.load_lateness: store.LOAD_LATENESS_SQL,
    store.item_catalog: store.ITEM_CATALOG_SQL,
    store.header_drift: store.HEADER_DRIFT_SQL,
    store.item_families: store.ITEM_FAMILIES_SQL,
    store.unify_renamed_items: store.UNIFIED_STORE_SQL,
    series.counter_consumption: series.DAILY_CONSUMPTION_SQL,
    series.resample_hourly: series.RESAMPLE_HOURLY_SQL,
    series.rolling_stats: series.ROLLING_STATS_SQL,
    series.interpolate_minute_grid: series.MINUTE_GRID_SQL,
    series.align_to_main_meter: series.METER_ALIGNMENT_SQL,
    series.sampling_gaps: series.SAMPLING_GAPS_SQL,
    series.forward_fill: series.FORWARD_FILL_SQL,
    series.constant_stretches: series.CONSTANT_STRETCHES_SQL,
    series.robust_outliers: series.ROBUST_OUTLIERS_SQL,
    series.item_correlations: series.ITEM_CORRELATIONS_SQL,
    streams.stream_upsert: merges.MERGED_STORE_SQL,
    streams.stream_distinct_readings: streams.DISTINCT_READINGS_SQL,
    streams.stream_window_stats: streams.WINDOW_STATISTICS_SQL,
    streams.stream_latest_values: streams.LATEST_VALUES_SQL,
    streams.stream_recording_runs: streams.RECORDING_RUNS_SQL,
}

CLUSTER_LIKE_CONF = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
}
SHUFFLE_QUERIES = [
    merges.normalize_batch,
    merges.overlapping_file_groups,
    store.export_wide_csv,
    store.item_families,
    series.sampling_gaps,
    series.forward_fill,
    series.robust_outliers,
    series.item_correlations,
]


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_result_matches_sql(result, site, query):
    assert_matches_sql(result, site, SQL_BY_QUERY[query])


@pytest.mark.parametrize("query", SHUFFLE_QUERIES)
def test_result_matches_sql_with_many_partitions_and_no_broadcast(
    spark, handmade_site, configure, query
):
    configure(CLUSTER_LIKE_CONF)
    assert_matches_sql(query(spark, handmade_site), handmade_site, SQL_BY_QUERY[query])

"""Queries that load export files into the reading store."""

import logging
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.functions.times import time_literal
from gaugelake.operators.merge import current_rows
from gaugelake.plans.deliveries import load_deliveries
from gaugelake.plans.intake import LoadRefused
from gaugelake.plans.load import backfill, read_cells, load_folder, read_batch
from gaugelake.reports import store as store_reports
from gaugelake.schema import ARCHIVE_SUFFIX, EXPORT_SUFFIX
from gaugelake.settings import ALL_FOLDERS, EVERY_EXPORT, SKIP_FAULTS, LoadSettings
from gaugelake.sources.files import list_files
from gaugelake.sources.location import Location
from gaugelake.sources.snapshot import (
    Snapshot,
    create_store,
    restore_exports,
    restore_folder,
    restore_store,
)
from gaugelake.sources.store import ReadingStore
from gaugelake.workspace import materialize, new_folder

log = logging.getLogger(__name__)

LOAD_TIMESTAMP = "2025-07-01T00:00:00.000000"
PREVIOUS_RUN_TIME = datetime(2025, 5, 1)


def _load_and_read_store(
    folder: Location, store: ReadingStore, settings: LoadSettings
) -> DataFrame:
    """Load the folder and return the store's contents, which are unchanged if the load is rejected."""
    try:
        load_folder(
            store.spark,
            folder,
            store.folder,
            settings,
            LOAD_TIMESTAMP,
            new_folder(store.spark, "quarantine"),
        )
    except LoadRefused as exc:
        log.error("%s", exc)
    return store.read()


def incremental_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the main job: atomically upsert the input folder's exports and archives into the existing store."""
    snapshot = Snapshot(spark, sf_dir)
    return _load_and_read_store(
        restore_folder(snapshot.inbox()),
        restore_store(current_rows(snapshot.stored())),
        LoadSettings(),
    )


def first_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create the store from the input folder."""
    return _load_and_read_store(
        restore_folder(Snapshot(spark, sf_dir).inbox()),
        create_store(spark),
        LoadSettings(),
    )


def lossless_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create a store, preserving the last column of exports whose lines have no trailing comma."""
    settings = replace(SKIP_FAULTS, last_column="auto")
    return _load_and_read_store(
        restore_folder(Snapshot(spark, sf_dir).inbox()), create_store(spark), settings
    )


def large_exports_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create a store from a few very large exports, reading their splits in parallel."""
    settings = replace(EVERY_EXPORT, any_suffix=True)
    return _load_and_read_store(
        restore_exports(Snapshot(spark, sf_dir).lines()), create_store(spark), settings
    )


def tolerant_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all deliveries as one batch, quarantining invalid archives, exports and lines instead of failing."""
    snapshot = Snapshot(spark, sf_dir)
    store = restore_store(current_rows(snapshot.stored()))
    return _load_and_read_store(
        restore_folder(snapshot.deliveries()), store, ALL_FOLDERS
    )


def monthly_item_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the input folder and count the stored readings per item and month."""
    loaded_df = _load_and_read_store(
        restore_folder(Snapshot(spark, sf_dir).inbox()),
        create_store(spark),
        SKIP_FAULTS,
    )
    return store_reports.count_monthly_item_readings(loaded_df)


def rerun_grown_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the folder before and after new files arrive, and report the changes to the store per month."""
    inbox_df = Snapshot(spark, sf_dir).inbox()
    store = create_store(spark)
    in_previous_run = F.col("modified_at") < time_literal(PREVIOUS_RUN_TIME)
    folder = restore_folder(inbox_df.filter(in_previous_run))
    load_folder(
        spark,
        folder,
        store.folder,
        SKIP_FAULTS,
        PREVIOUS_RUN_TIME.isoformat(timespec="microseconds"),
    )
    before_df = materialize(store.read())
    after_df = _load_and_read_store(
        restore_folder(inbox_df.filter(~in_previous_run), folder), store, SKIP_FAULTS
    )
    return store_reports.compare_stores(before_df, after_df)


def load_deliveries_in_turn(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create a store by loading each delivery atomically, so that a corrupt one leaves no partial writes."""
    store = create_store(spark)
    load_deliveries(
        Snapshot(spark, sf_dir).deliveries(), store, created_at=LOAD_TIMESTAMP
    )
    return store.read()


def backfill_by_arrival(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the store as if each file had been loaded on its arrival date."""
    store = create_store(spark)
    backfill(Snapshot(spark, sf_dir).inbox(), store)
    return store.read()


def folder_to_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the input folder's USER and Cond exports as a sorted, deduplicated batch, empty if validation fails."""
    folder = restore_folder(Snapshot(spark, sf_dir).inbox())
    try:
        return read_batch(
            spark, folder, LoadSettings(name_patterns=("USER", "Cond")), LOAD_TIMESTAMP
        )
    except LoadRefused as exc:
        log.error("%s", exc)
        return create_store(spark).read()


def exports_to_long(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recursively read all exports outside archives into one long-format table with lineage, keeping duplicates."""
    files_df = list_files(
        spark, restore_folder(Snapshot(spark, sf_dir).inbox()), recursive=True
    )
    cells_df = read_cells(
        files_df.filter(F.col("file_path").endswith(EXPORT_SUFFIX)),
        EVERY_EXPORT,
        LOAD_TIMESTAMP,
    )
    return cells_df.select(
        "time_text", "item", "reading_value", "source_file", "created_at"
    )


def zipped_exports_to_long(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read matching exports from the folder's archives into one long-format table with each cell's source position."""
    files_df = list_files(spark, restore_folder(Snapshot(spark, sf_dir).inbox()))
    cells_df = read_cells(
        files_df.filter(F.col("file_path").endswith(ARCHIVE_SUFFIX)), SKIP_FAULTS
    )
    return cells_df.drop("time_text", "created_at")

"""Queries that inspect input folders and their exports before a load."""

from pyspark.sql import DataFrame, SparkSession

from gaugelake.plans.export import transcode
from gaugelake.reports import clock, exports, folder
from gaugelake.sources.files import list_files
from gaugelake.sources.snapshot import Snapshot, restore_folder
from gaugelake.workspace import new_folder


def archive_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recursively find the archives in the input folder, and extract and list their CSV members."""
    return folder.build_archive_inventory(
        list_files(
            spark, restore_folder(Snapshot(spark, sf_dir).inbox()), recursive=True
        )
    )


def load_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether a load would read each file and archive entry, and in what order."""
    return folder.build_load_manifest(Snapshot(spark, sf_dir).inbox())


def ingest_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the exports found, matched, loaded and skipped, per archive and for standalone files."""
    return folder.count_ingested_exports(Snapshot(spark, sf_dir).inbox())


def reconcile_folder_with_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify which exports are already stored and which contain new or changed values."""
    snapshot = Snapshot(spark, sf_dir)
    return folder.reconcile_exports(snapshot.inbox(), snapshot.stored())


def validate_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which deliveries an all-or-nothing load would accept."""
    return folder.validate_deliveries(Snapshot(spark, sf_dir).deliveries())


def fault_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List all faults in the deliveries so that the senders can fix them."""
    return folder.build_fault_report(Snapshot(spark, sf_dir).deliveries())


def detect_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the encoding of every export, whether standalone or zipped."""
    return exports.detect_encodings(Snapshot(spark, sf_dir).inbox())


def header_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the id, name, unit and item of every header column."""
    return exports.build_header_catalog(Snapshot(spark, sf_dir).inbox())


def header_layouts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the distinct column layouts with their frequency and arrival times."""
    return exports.summarize_header_layouts(Snapshot(spark, sf_dir).inbox())


def infer_column_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the type of each item column and the common type that its export would widen to."""
    return exports.infer_column_types(Snapshot(spark, sf_dir).inbox())


def dropped_column_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which column a load drops from each export and how many values are lost."""
    return exports.audit_dropped_columns(Snapshot(spark, sf_dir).inbox())


def transcode_exports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rewrite all exports as plain UTF-8 files, deduplicated by content."""
    return transcode(Snapshot(spark, sf_dir).inbox(), new_folder(spark, "transcoded"))


def clock_jumps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find lines in the long exports whose timestamp repeats, goes backwards or jumps ahead by more than a day."""
    return clock.find_clock_jumps(Snapshot(spark, sf_dir).lines())

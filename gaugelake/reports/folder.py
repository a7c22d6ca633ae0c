"""Reports on an input folder's contents and expected load results. Every report takes a DataFrame of files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.paths import base_name, folder_name, matches_any
from gaugelake.operators.hot_keys import join_by_key
from gaugelake.operators.lookup import Lookup, salt
from gaugelake.operators.merge import current_rows
from gaugelake.operators.months import in_months
from gaugelake.operators.ordering import number_rows
from gaugelake.operators.reshape import export_order, unpivot
from gaugelake.operators.sizing import sized_partitions
from gaugelake.operators.tally import count_flags
from gaugelake.operators.verdicts import faults, is_file, build_verdicts
from gaugelake.plans.intake import StagedExports
from gaugelake.schema import (
    ARCHIVE_SUFFIX,
    CORRUPT_ARCHIVE,
    DECODED,
    EXPORT_KEY_COLUMNS,
    EXPORT_SUFFIX,
    KEY_COLUMNS,
    VALID,
    UNDECODABLE,
)
from gaugelake.settings import ALL_FOLDERS, EVERY_EXPORT, LoadSettings
from gaugelake.sources.archives import find_corrupt_archives, scan_archives
from gaugelake.sources.exports import is_in_scope, is_first_block, scan_exports
from gaugelake.sources.side_table import SideTable
from gaugelake.workspace import ScratchFolder, materialize

LOOSE_FILES_PATH = ""


def build_archive_inventory(
    files: DataFrame, quarantine: SideTable = SideTable()
) -> DataFrame:
    """List every ``.csv`` archive member with its uncompressed size and SHA-256. Corrupt archives are quarantined."""
    entries = materialize(scan_archives(files))
    corrupt_archives = quarantine.add(
        find_corrupt_archives(entries), "corrupt archives"
    )
    members = entries.filter(F.col("sha256").isNotNull())
    counts = members.groupBy("file_path").agg(F.count("*").alias("n_csv_members"))
    return Lookup(
        counts.join(corrupt_archives, "file_path", "left_anti"), ["file_path"]
    ).join(members, salt("member_no"))


def build_load_manifest(
    files: DataFrame, settings: LoadSettings = LoadSettings()
) -> DataFrame:
    """Dry-run a load, listing each file and archive entry with its skip reason or its position in the load order."""
    entries = materialize(
        scan_archives(files.filter(is_in_scope(settings))).select(
            *EXPORT_KEY_COLUMNS, "member_path"
        )
    )
    corrupt_archives = find_corrupt_archives(entries).withColumn(
        "is_corrupt", F.lit(True)
    )
    is_entry = F.col("member_no") > 0
    is_corrupt = F.col("is_corrupt").isNotNull()
    file_rows = files.select("file_path", F.lit(0).alias("member_no"))
    listing = file_rows.unionByName(entries.filter(is_entry), allowMissingColumns=True)

    name = F.coalesce("member_path", base_name(F.col("file_path")))
    decision = (
        F.when(~is_in_scope(settings), "subfolder")
        .when(is_corrupt, "corrupt")
        .when(~is_entry & name.endswith(ARCHIVE_SUFFIX), "archive")
        .when(~name.endswith(EXPORT_SUFFIX), "suffix")
        .when(~matches_any(name, settings.name_patterns), "name")
        .otherwise("load")
    )
    candidates = listing.join(corrupt_archives, "file_path", "left").filter(
        ~(is_entry & is_corrupt)
    )
    decisions = candidates.select(
        *EXPORT_KEY_COLUMNS, "member_path", decision.alias("decision")
    )
    is_loaded = F.col("decision") == "load"
    numbered = number_rows(decisions, [~is_loaded, *export_order()], "load_order")
    return numbered.withColumn("load_order", F.when(is_loaded, F.col("load_order")))


def count_ingested_exports(
    files: DataFrame, settings: LoadSettings = LoadSettings()
) -> DataFrame:
    """Count exports found, matched, loaded and skipped per archive. Loose files are grouped under an empty path."""
    path = F.col("file_path")
    archive_path = (
        F.when(path.endswith(ARCHIVE_SUFFIX), path)
        .otherwise(LOOSE_FILES_PATH)
        .alias("archive_path")
    )
    loose_files_row = files.sparkSession.range(1, numPartitions=1).select(
        F.lit(LOOSE_FILES_PATH).alias("file_path")
    )
    listing = (
        files.filter(is_in_scope(settings))
        .select("file_path")
        .unionByName(loose_files_row)
    )
    verdict_flags = {
        "n_corrupt": is_file(CORRUPT_ARCHIVE),
        "n_csv": is_file() & (F.col("member_no") > 0),
        "n_matched": is_file(DECODED, UNDECODABLE),
        "n_loaded": is_file(DECODED),
        "n_skipped": is_file(UNDECODABLE),
        "n_body_lines": ~is_file(),
    }
    counts = count_flags(
        [archive_path],
        (build_verdicts(scan_exports(files, settings)), verdict_flags),
        (listing, {"n_csv": path.endswith(EXPORT_SUFFIX)}),
    )
    return counts.withColumn("n_corrupt", F.col("n_corrupt") > 0).withColumnRenamed(
        "n_corrupt", "is_corrupt"
    )


def validate_deliveries(
    files: DataFrame, settings: LoadSettings = ALL_FOLDERS
) -> DataFrame:
    """Summarize each folder's contents and report whether an all-or-nothing load would accept it."""
    verdict_flags = {
        "n_corrupt": is_file(CORRUPT_ARCHIVE),
        "n_exports": is_file(DECODED, UNDECODABLE),
        "n_undecodable": is_file(UNDECODABLE),
        "n_sound_lines": F.col("verdict") == VALID,
        "n_faulty_lines": ~is_file() & (F.col("verdict") != VALID),
    }
    counts = count_flags(
        [folder_name(F.col("file_path")).alias("delivery")],
        (files, {"n_files": F.lit(True)}),
        (build_verdicts(scan_exports(files, settings)), verdict_flags),
    )
    return counts.withColumn(
        "accepted", (F.col("n_corrupt") == 0) & (F.col("n_faulty_lines") == 0)
    )


def build_fault_report(
    files: DataFrame, settings: LoadSettings = EVERY_EXPORT
) -> DataFrame:
    """List every corrupt archive, undecodable export and invalid line, with its location and failure reason."""
    return faults(scan_exports(files, settings))


def reconcile_exports(
    files: DataFrame, readings: DataFrame, settings: LoadSettings = LoadSettings()
) -> DataFrame:
    """Count each export's values that are missing from, equal to or different from the stored ``readings``.

    Only the months covered by the exports are read from the store.
    """
    value = F.col("reading_value")
    is_found = F.col("is_found").isNotNull()
    is_same = value.eqNullSafe(F.col("stored_value"))
    outcome_flags = {
        "n_missing": ~is_found,
        "n_same": is_same,
        "n_different": is_found & ~is_same,
    }
    with ScratchFolder(files.sparkSession) as scratch:
        staged = StagedExports(files, settings, scratch)
        cells = unpivot(staged.lines()).filter(value.isNotNull())
        current = current_rows(readings.filter(in_months(staged.months())))
        stored = current.select(
            *KEY_COLUMNS, value.alias("stored_value"), F.lit(True).alias("is_found")
        )
        joined = join_by_key(
            cells, stored, salt(*EXPORT_KEY_COLUMNS, "line_no"), "left"
        )
        counts = count_flags(
            EXPORT_KEY_COLUMNS,
            (joined, outcome_flags),
            (staged.blocks.filter(is_first_block(DECODED)), {}),
        )
        with sized_partitions(counts):
            return materialize(
                counts.withColumn(
                    "is_stored", (F.col("n_missing") == 0) & (F.col("n_different") == 0)
                )
            )

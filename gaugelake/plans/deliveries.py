"""Load multiple input folders in one job. Each folder is a delivery that is accepted or rejected as a whole."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.paths import folder_name
from gaugelake.operators.reshape import parse_blocks
from gaugelake.operators.verdicts import faults
from gaugelake.plans.intake import StagedExports
from gaugelake.plans.load import LoadTimestamp, upsert_lines
from gaugelake.schema import EXPORT_KEY_COLUMNS, UNDECODABLE
from gaugelake.settings import ALL_FOLDERS, LoadSettings
from gaugelake.sources.side_table import SideTable
from gaugelake.sources.store import ReadingStore
from gaugelake.workspace import ScratchFolder


def _delivery_name(path_column: str = "file_path") -> Column:
    return folder_name(F.col(path_column))


def load_deliveries(
    files: DataFrame,
    store: ReadingStore,
    settings: LoadSettings = ALL_FOLDERS,
    created_at: LoadTimestamp = None,
    quarantine: SideTable = SideTable(),
    rejects: SideTable = SideTable(),
) -> DataFrame:
    """Load all valid deliveries, and return the rejected ones with their fault count and first fault.

    If deliveries were loaded sequentially in name order, the last one would take precedence for each key. Ranking by
    name in descending order gives the same result in a single job, regardless of the number of deliveries.
    """
    with ScratchFolder(store.spark) as scratch:
        staged = StagedExports(files, settings, scratch)
        fault_summary = (
            quarantine.add(faults(staged.blocks), "faults")
            .filter(F.col("fault") != UNDECODABLE)
            .groupBy(_delivery_name().alias("delivery"))
            .agg(
                F.count("*").alias("n_faults"),
                F.min(F.struct(*EXPORT_KEY_COLUMNS, "line_no", "fault")).alias("first"),
            )
        )
        rejected_df = rejects.add(
            fault_summary.select("delivery", "n_faults", "first.*"),
            "refused deliveries",
        )
        accepted_df = staged.blocks.withColumn("delivery", _delivery_name()).join(
            rejected_df, "delivery", "left_anti"
        )
        delivery_order = _delivery_name("read_order.file_path").desc_nulls_last()
        upsert_lines(
            parse_blocks(accepted_df, settings.last_column),
            staged,
            store,
            created_at,
            [delivery_order],
        )
    return rejected_df

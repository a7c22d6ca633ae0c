"""Load jobs that unpivot a folder of wide exports into readings and upsert them into the store."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.operators.line_merge import merge_lines, lines_to_readings
from gaugelake.operators.merge import input_order
from gaugelake.operators.months import with_month
from gaugelake.operators.reshape import unpivot
from gaugelake.plans.intake import StagedExports, LoadReport
from gaugelake.schema import (
    EXPORT_KEY_COLUMNS,
    KEY_COLUMNS,
    MONTH_COLUMNS,
    READING_COLUMNS,
)
from gaugelake.settings import SKIP_FAULTS, LoadSettings
from gaugelake.sources.files import list_files
from gaugelake.sources.location import PathLike
from gaugelake.sources.side_table import SideTable
from gaugelake.sources.store import ReadingStore
from gaugelake.workspace import ScratchFolder

END_OF_DAY = "T23:59:59.000000"

LoadTimestamp = str | Column | None


def resolve_load_timestamp(created_at: LoadTimestamp = None) -> Column:
    """Return the ``created_at`` column for a string or expression, defaulting to the current UTC time."""
    if created_at is None:
        created_at = (
            datetime.now(UTC).replace(tzinfo=None).isoformat(timespec="microseconds")
        )
    return F.lit(created_at)


def load_folder(
    spark: SparkSession,
    input_dir: PathLike,
    store_dir: PathLike,
    settings: LoadSettings = LoadSettings(),
    created_at: LoadTimestamp = None,
    quarantine_dir: PathLike | None = None,
    value_type: str | None = None,
    misfits_dir: PathLike | None = None,
) -> LoadReport:
    """Load the CSV exports and ZIP archives in ``input_dir`` into the store in ``store_dir``, creating it if needed.

    The batch is deduplicated by time and item according to ``settings.keep``. Each remaining reading replaces the
    stored row, even with a null value, unless that row has a later ``created_at``. A rejected or interrupted load is
    safe to rerun.

    An existing store keeps its value type; a new one uses ``value_type``, defaulting to string. A deduplicated reading
    that doesn't match that type changes no stored row and is added, as a string, to the table in ``misfits_dir``.
    """
    files = list_files(spark, input_dir, settings.recursive)
    store = ReadingStore(spark, store_dir, value_type)
    return load_files(
        files,
        store,
        settings,
        created_at,
        SideTable(quarantine_dir),
        SideTable(misfits_dir),
    )


def load_files(
    files: DataFrame,
    store: ReadingStore,
    settings: LoadSettings = LoadSettings(),
    created_at: LoadTimestamp = None,
    quarantine: SideTable = SideTable(),
    misfits: SideTable = SideTable(),
) -> LoadReport:
    """Load a DataFrame of files, as in ``load_folder``. ``created_at`` may be an expression over ``modified_at``."""
    with ScratchFolder(store.spark) as scratch:
        staged = StagedExports(files, settings, scratch)
        report = staged.check(quarantine)
        upsert_lines(staged.lines(), staged, store, created_at, misfits=misfits)
    return report


def upsert_lines(
    lines: DataFrame,
    staged: StagedExports,
    store: ReadingStore,
    created_at: LoadTimestamp,
    ranks: Sequence[Column] = (),
    misfits: SideTable = SideTable(),
) -> None:
    """Upsert some or all of the staged lines. Ties on load timestamp are broken by ``ranks``, then by input order."""
    timestamped_lines = lines.withColumn(
        "created_at", resolve_load_timestamp(created_at)
    )
    read_order = input_order("read_order", staged.settings.keep)
    if store.value_type == "string":
        merge_plan = staged.routes(store.months())
        store.update(
            staged.months(),
            lambda stored_df: merge_lines(
                stored_df, timestamped_lines, read_order, merge_plan, ranks
            ),
        )
    else:
        store.upsert(
            lines_to_readings(with_month(timestamped_lines)),
            [*ranks, *read_order],
            staged.months(),
            misfits,
        )


def backfill(
    files: DataFrame, store: ReadingStore, settings: LoadSettings = SKIP_FAULTS
) -> LoadReport:
    """Reproduce a series of daily loads in one job, using the end of each file's arrival day as its load timestamp."""
    return load_files(
        files,
        store,
        settings,
        F.concat(F.to_date("modified_at").cast("string"), F.lit(END_OF_DAY)),
    )


def read_cells(
    files: DataFrame,
    settings: LoadSettings = LoadSettings(),
    created_at: LoadTimestamp = None,
) -> DataFrame:
    """Read the exports in ``files`` in long format, before deduplication, with each cell's source position."""
    staged = StagedExports(files, settings)
    staged.check()
    cells = unpivot(staged.lines()).withColumn(
        "created_at", resolve_load_timestamp(created_at)
    )
    return cells.select(
        *EXPORT_KEY_COLUMNS, "line_no", "column_no", "time_text", *READING_COLUMNS
    )


def read_batch(
    spark: SparkSession,
    input_dir: PathLike,
    settings: LoadSettings = LoadSettings(),
    created_at: LoadTimestamp = None,
) -> DataFrame:
    """Return the batch ``load_folder`` would upsert, deduplicated and sorted by time and item, null times first."""
    staged = StagedExports(list_files(spark, input_dir, settings.recursive), settings)
    staged.check()
    lines = staged.lines().withColumn("created_at", resolve_load_timestamp(created_at))
    empty_df = with_month(unpivot(lines).select(*READING_COLUMNS)).filter(F.lit(False))
    batch = merge_lines(
        empty_df, lines, input_order("read_order", settings.keep), staged.routes()
    )
    return batch.select(*READING_COLUMNS, *MONTH_COLUMNS).orderBy(
        *MONTH_COLUMNS, *KEY_COLUMNS
    )

"""The staging phase of every load: read the files once, validate each line and report the results."""

import logging
import math
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from gaugelake.functions.times import month_columns
from gaugelake.operators.line_merge import LinePartitioning, MergePlan
from gaugelake.operators.lookup import Lookup
from gaugelake.operators.reshape import parse_blocks, with_layout
from gaugelake.operators.verdicts import faults, is_file, build_verdicts
from gaugelake.schema import (
    DECODED,
    EXPORT_KEY_COLUMNS,
    VALID,
    UNDECODABLE,
    UNMATCHED,
    Month,
)
from gaugelake.settings import LoadSettings
from gaugelake.sources.exports import scan_exports
from gaugelake.sources.side_table import SideTable
from gaugelake.workspace import LARGE_ROW_WRITE_OPTIONS, ScratchFolder

log = logging.getLogger(__name__)

# Skew threshold: a timestamp with more cells than this is too large for a single task.
CROWDED_CELLS = 200_000
BY_LINE_SHARE = 0.6

# Time periods are hash-partitioned, so each task needs several of them to keep the load balanced.
PERIODS_PER_TASK = 8


@dataclass(frozen=True)
class FaultCount:
    """The count of one fault type and the location of its first occurrence."""

    count: int
    file_path: str
    member_no: int
    line_no: int

    def __str__(self) -> str:
        member = f", member {self.member_no}" if self.member_no else ""
        line = f", line {self.line_no}" if self.line_no else ""
        return f"{self.count} (first in {self.file_path}{member}{line})"


@dataclass(frozen=True)
class LoadReport:
    """Summary of what a load read and skipped. ``quarantined`` holds all faults, or ``None`` if there were none."""

    n_exports: int
    n_sound_lines: int
    faults: dict[str, FaultCount]
    quarantined: DataFrame | None

    def __str__(self) -> str:
        fault_summary = "".join(
            f"; {fault_type}: {count}"
            for fault_type, count in sorted(self.faults.items())
        )
        return f"{self.n_exports} exports with {self.n_sound_lines} sound lines{fault_summary}"


class LoadRefused(Exception):
    """Raised when an all-or-nothing load finds a corrupt archive or an invalid line. The store is left unchanged."""

    def __init__(self, report: LoadReport):
        super().__init__(f"Load refused: {report}")
        self.report = report


class StagedExports:
    """The selected exports from ``files``, decoded into a scratch table.

    Validation and loading both read that table, so they see the same data even if a logger rewrites a file mid-load.
    """

    def __init__(
        self,
        files: DataFrame,
        settings: LoadSettings,
        scratch: ScratchFolder | None = None,
    ):
        self.settings = settings
        self._scratch = scratch or ScratchFolder(files.sparkSession)
        self.blocks = self._scratch.table(
            scan_exports(files, settings),
            **LARGE_ROW_WRITE_OPTIONS | {"compression": "snappy"},
        )

    def lines(self) -> DataFrame:
        """Return the validated body lines, each with its export's items."""
        return parse_blocks(self.blocks, self.settings.last_column)

    def months(self) -> set[Month]:
        """Return the months that contain valid lines."""
        return {tuple(row.month) for row in self._tally if row.verdict == VALID}

    def routes(self, stored_months: Collection[Month] = ()) -> MergePlan:
        """Choose a merge strategy per month. A second strategy adds scans of the lines, so it must cover most cells."""
        skewed_months = {
            tuple(row.month) for row in self._tally if row.most_cells > CROWDED_CELLS
        }
        cell_counts = {
            tuple(row.month): row.n_cells for row in self._tally if row.verdict == VALID
        }
        months = cell_counts.keys() | skewed_months
        unskewed_months = cell_counts.keys() - skewed_months

        def should_merge_by_line(candidates: set[Month]) -> bool:
            covers_most_cells = sum(
                cell_counts[month] for month in candidates
            ) >= BY_LINE_SHARE * sum(cell_counts.values())
            return bool(candidates) and covers_most_cells and self._layouts.is_small

        if should_merge_by_line(by_line_months := unskewed_months - set(stored_months)):
            return MergePlan(by_line_months, months - by_line_months, self._layouts)
        if should_merge_by_line(unskewed_months):
            return MergePlan(
                set(), months, self._layouts, self._gathering(unskewed_months)
            )
        return MergePlan(set(), months)

    def check(self, quarantine: SideTable = SideTable()) -> LoadReport:
        """Add all faults to ``quarantine``, and raise ``LoadRefused`` if the settings don't allow skipping them."""
        counts, first_locations = Counter(), {}
        for row in self._tally:
            counts[row.verdict] += row.n
            if row.verdict not in (VALID, DECODED, UNMATCHED):
                first_locations[row.verdict] = min(
                    row.first, first_locations.get(row.verdict, row.first)
                )
        fault_counts = {
            fault_type: FaultCount(counts[fault_type], *location)
            for fault_type, location in first_locations.items()
        }

        quarantined_df = None
        if fault_counts:
            has_invalid_lines = any(fault.line_no for fault in fault_counts.values())
            blocks_to_scan = (
                self.blocks
                if has_invalid_lines
                else self.blocks.filter(F.col("status") != DECODED)
            )
            quarantined_df = quarantine.add(faults(blocks_to_scan), "faults")
        report = LoadReport(
            counts[DECODED], counts[VALID], fault_counts, quarantined_df
        )
        if self.settings.on_fault == "refuse" and fault_counts.keys() - {UNDECODABLE}:
            raise LoadRefused(report)
        log.log(logging.WARNING if fault_counts else logging.INFO, "Read %s", report)
        return report

    def _gathering(self, months: set[Month]) -> LinePartitioning:
        """Size the line partitions. Timestamps are whole seconds, so peak cells per timestamp bound a period's size."""
        valid_stats = [
            row
            for row in self._tally
            if row.verdict == VALID and tuple(row.month) in months
        ]
        peak_cells = max(
            (row.most_cells for row in valid_stats if None not in row.month), default=1
        )
        n_tasks = math.ceil(sum(row.n_cells for row in valid_stats) / CROWDED_CELLS)
        return LinePartitioning(
            months,
            n_tasks,
            seconds=max(1, CROWDED_CELLS // (PERIODS_PER_TASK * peak_cells)),
        )

    @cached_property
    def _layouts(self) -> Lookup:
        """Lookup of the distinct item lists, built by reading only the headers."""
        layouts = with_layout(self.blocks, self.settings.last_column).select(
            "items_digest", "items"
        )
        return Lookup(layouts.distinct(), ["items_digest"], self._scratch)

    @cached_property
    def _tally(self) -> list[Row]:
        """Validation statistics, with one row per verdict and month."""
        return (
            build_verdicts(self.blocks)
            .groupBy("reading_time", "verdict")
            .agg(
                F.count("*").alias("n"),
                F.sum(F.when(is_file(), 0).otherwise(F.col("width"))).alias("n_cells"),
                F.min(
                    F.when(
                        F.col("verdict") != VALID,
                        F.struct(*EXPORT_KEY_COLUMNS, "line_no"),
                    )
                ).alias("first"),
            )
            .groupBy("verdict", F.struct(*month_columns()).alias("month"))
            .agg(
                F.sum("n").alias("n"),
                F.sum("n_cells").alias("n_cells"),
                F.max("n_cells").alias("most_cells"),
                F.min("first").alias("first"),
            )
            .collect()
        )

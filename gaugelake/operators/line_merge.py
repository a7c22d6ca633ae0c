"""Merge export lines and stored rows into one row per key. Each month uses one of two equivalent strategies.

*By line.* Readings can only be duplicates if they have the same timestamp, and all cells of a line share one. So whole
lines are range-partitioned by time, without their item names, and unpivoted afterwards. A line is far smaller than its
readings, and one shuffle and sort both deduplicate and cluster the store's files. This suits a first load or backfill.

*By cell.* Lines are unpivoted first, and keys are deduplicated before the shuffle. This suits months in which range
partitions of lines would be skewed: those with a hot timestamp or with stored rows. The deduplicated rows then share
one shuffle with the stored rows. If no timestamp is hot, duplicates are co-located as whole lines, so only the
deduplicated rows are ever shuffled as readings.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.times import epoch_seconds, period_index
from gaugelake.operators.lookup import Lookup
from gaugelake.operators.merge import (
    first_row_per_key,
    merge_for_write,
    deduplicate_batch,
)
from gaugelake.operators.months import in_months, with_month
from gaugelake.operators.reshape import read_order, unpivot
from gaugelake.schema import KEY_COLUMNS, MONTH_COLUMNS, READING_COLUMNS, Month

# The month doesn't change the time order, but it tells Spark that rows are sorted by the store's partition columns.
TIME_KEY = (*MONTH_COLUMNS, "reading_time")

MergeStrategy = Callable[[DataFrame], DataFrame]


class LinePartitioning(NamedTuple):
    """The by-cell ``months`` whose whole lines are first repartitioned into ``n_tasks`` by periods of ``seconds``."""

    months: set[Month]
    n_tasks: int
    seconds: int


class MergePlan(NamedTuple):
    """The months of a load, grouped by merge strategy. A month with stored rows must use ``by_cell``.

    ``by_line`` requires ``layouts``: the ``items`` of each ``items_digest``, small enough to broadcast.
    ``gathering`` requires it too.
    """

    by_line: set[Month]
    by_cell: set[Month]
    layouts: Lookup | None = None
    gathering: LinePartitioning | None = None


def lines_to_readings(lines: DataFrame) -> DataFrame:
    """Unpivot validated lines that have a ``created_at`` into readings, each with its ``read_order``."""
    return unpivot(lines).select(
        *READING_COLUMNS, *MONTH_COLUMNS, read_order().alias("read_order")
    )


def merge_lines(
    stored: DataFrame,
    lines: DataFrame,
    input_order: Sequence[Column],
    plan: MergePlan,
    ranks: Sequence[Column] = (),
) -> DataFrame:
    """Merge validated ``lines`` that have a ``created_at``, like ``merge_latest``. The result is clustered by month.

    Ties on ``created_at`` are broken by ``ranks``, then by ``input_order``, which sorts on ``read_order``.
    """
    precedence = [*ranks, *input_order]
    partitioning = plan.gathering

    def merge_by_line(df: DataFrame) -> DataFrame:
        partitioned = plan.layouts.join(
            df.drop("items").repartitionByRange(*TIME_KEY), how="left"
        )
        return first_row_per_key(
            lines_to_readings(partitioned),
            [F.desc("created_at"), *precedence],
            [*TIME_KEY, "item"],
        )

    def deduplicate_by_period(df: DataFrame) -> DataFrame:
        period = period_index(
            epoch_seconds(F.col("reading_time")), partitioning.seconds
        ).alias("_period")
        partitioned = plan.layouts.join(
            df.drop("items").repartition(partitioning.n_tasks, period), how="left"
        )
        return deduplicate_batch(
            lines_to_readings(partitioned).select("*", period),
            precedence,
            [*KEY_COLUMNS, "_period"],
        ).drop("_period")

    def deduplicate_cells(df: DataFrame) -> DataFrame:
        return deduplicate_batch(lines_to_readings(df), precedence)

    def merge_by_cell(df: DataFrame) -> DataFrame:
        period_months = partitioning.months if partitioning else set()
        new = _route_by_month(
            df,
            period_months,
            deduplicate_by_period,
            plan.by_cell - period_months,
            deduplicate_cells,
        )
        if ranks or "read_order" in stored.columns:
            return merge_for_write(stored, new, precedence)
        # A stored row without a read order loses ties anyway, so the deduplicated rows no longer need the column.
        return merge_for_write(stored, new.drop("read_order"))

    return _route_by_month(
        with_month(lines), plan.by_line, merge_by_line, plan.by_cell, merge_by_cell
    )


def _route_by_month(
    lines: DataFrame,
    months: set[Month],
    strategy: MergeStrategy,
    other_months: set[Month],
    other_strategy: MergeStrategy,
) -> DataFrame:
    """Apply ``strategy`` to the lines in ``months``, and ``other_strategy`` to all the rest."""
    if not months:
        return other_strategy(lines)
    if not other_months:
        return strategy(lines)
    is_selected = in_months(months)
    return strategy(lines.filter(is_selected)).unionByName(
        other_strategy(lines.filter(~is_selected)), allowMissingColumns=True
    )

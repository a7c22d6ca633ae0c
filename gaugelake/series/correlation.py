"""Pairwise correlation of items that are recorded together.

Points are never joined row by row. A *block*, a few hours of one source file, forms an item-by-time matrix, and matrix
products give the sums for all its item pairs at once. Wide blocks are split into *tiles* of items and processed one
tile pair at a time to bound the matrix size. Blocks from the same week with the same items go to the same task, which
merges the moments across all its weeks and emits one row per item pair for the whole *block group*.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.times import HOUR, period_index
from gaugelake.operators.lookup import Lookup, salt
from gaugelake.operators.sizing import repartition_by_size
from gaugelake.operators.tasks import map_to_rows
from gaugelake.series.points import second
from gaugelake.workspace import LARGE_ROW_WRITE_OPTIONS, materialize

BLOCK_KEY_COLUMNS = ["period", "source_file"]
BLOCK_SECONDS = 6 * HOUR
ITEMS_PER_TILE = 128
BLOCKS_PER_WEEK = 28
BLOCK_GROUP_COLUMNS = ["layout", "low_tile", "high_tile"]
PAIR_COLUMNS = ["item_a", "item_b"]
MOMENT_COLUMNS = ["mean_a", "mean_b", "squares_a", "squares_b", "products"]

# Error from rounding a block group's means to doubles. It matters when an item varies little relative to its mean.
REMAINDER_COLUMNS = ["rest_a", "rest_b"]

# Sums of squares that cancel to less than this fraction of their uncentred value are recomputed from the raw values.
CANCELLATION_THRESHOLD = 1e-4


def compute_item_correlations(
    points: DataFrame, min_pairs: int = 30, tile_items: int = ITEMS_PER_TILE
) -> DataFrame:
    """Compute the Pearson correlation of item pairs with at least ``min_pairs`` points matched on time and source file.

    The correlation is null if either item is constant over those points.
    """
    return compute_pair_moments(points, min_pairs, tile_items).select(
        *PAIR_COLUMNS, "n_pairs", "correlation"
    )


def compute_pair_moments(
    points: DataFrame, min_pairs: int, tile_items: int = ITEMS_PER_TILE
) -> DataFrame:
    """Return the ``compute_item_correlations`` result with each pair's means and centred sums of squares and products."""

    def compute_partition_moments(series_rows: Iterator[dict]) -> Iterator[dict]:
        return (
            _compute_block_group_moments(block_group)
            for _, block_group in groupby(series_rows, itemgetter(*BLOCK_GROUP_COLUMNS))
        )

    tiles = _replicate_to_tile_pairs(
        _collect_block_series(points), min_pairs, tile_items
    )
    sorted_tiles = tiles.repartition(*BLOCK_GROUP_COLUMNS, "week").sortWithinPartitions(
        *BLOCK_GROUP_COLUMNS, *BLOCK_KEY_COLUMNS, "item"
    )
    stats_schema = dict.fromkeys(["n", *MOMENT_COLUMNS, *REMAINDER_COLUMNS], "double")
    partial_moments = map_to_rows(
        sorted_tiles,
        compute_partition_moments,
        dict.fromkeys(PAIR_COLUMNS, "string") | stats_schema,
    )
    raw_correlation = F.try_divide(
        F.col("products"), F.sqrt("squares_a") * F.sqrt("squares_b")
    )
    correlation = F.when(
        F.abs(raw_correlation) > 1, F.signum(raw_correlation)
    ).otherwise(raw_correlation)
    return (
        _merge_partial_moments(materialize(partial_moments))
        .filter(F.col("n_pairs") >= min_pairs)
        .withColumn("correlation", correlation)
    )


def _collect_block_series(points: DataFrame) -> DataFrame:
    """Return one row per block and item, with the item's ``n`` points collected into arrays."""
    bucketed = points.withColumns(
        {"second": second(), "period": period_index(second(), BLOCK_SECONDS)}
    )
    grouped = repartition_by_size(bucketed, *BLOCK_KEY_COLUMNS, "item").groupBy(
        *BLOCK_KEY_COLUMNS, "item"
    )
    collected = grouped.agg(
        F.collect_list(F.struct("second", "reading_number")).alias("points")
    )
    series_columns = {
        "seconds": F.col("points.second"),
        "numbers": F.col("points.reading_number"),
        "n": F.size("points"),
    }
    return materialize(
        collected.withColumns(series_columns).drop("points"), **LARGE_ROW_WRITE_OPTIONS
    )


def _replicate_to_tile_pairs(
    block_series: DataFrame, min_points: int, tile_items: int
) -> DataFrame:
    """Drop items with fewer than ``min_points`` points, then copy each series to every tile pair containing its tile."""
    rare_items = (
        block_series.groupBy("item")
        .agg(F.sum("n").alias("n_points"))
        .filter(F.col("n_points") < min_points)
    )
    eligible_series = Lookup(rare_items, ["item"]).join(
        block_series, F.col("period"), "left_anti"
    )
    layout_hash = F.concat_ws(
        " ",
        F.count("*"),
        *(F.bit_xor(F.xxhash64(F.lit(seed), "item")) for seed in (0, 1)),
    )
    blocks = eligible_series.groupBy(*BLOCK_KEY_COLUMNS).agg(
        F.ceil(F.count("*") / tile_items).alias("n_tiles"), layout_hash.alias("layout")
    )
    blocks = blocks.withColumn("week", F.floor(F.col("period") / BLOCKS_PER_WEEK))
    with_block_info = Lookup(blocks, BLOCK_KEY_COLUMNS).join(
        eligible_series, salt("item")
    )

    n_tiles = F.col("n_tiles")
    tiled = with_block_info.withColumn("tile", F.pmod(F.xxhash64("item"), n_tiles))
    replicated = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
    return replicated.withColumns(
        {"low_tile": F.least("tile", "other"), "high_tile": F.greatest("tile", "other")}
    )


def _compute_block_group_moments(block_group: Iterator[dict]) -> dict:
    """Compute and merge the moments of blocks with the same items, using the Chan-Golub-LeVeque pairwise update.

    Each pair's running means are stored relative to those of its first block to avoid accumulating rounding error.
    """
    totals = reference_means = None
    for _, block in groupby(block_group, itemgetter(*BLOCK_KEY_COLUMNS)):
        series_rows = list(block)
        if totals is None:
            totals = np.zeros(
                (1 + len(MOMENT_COLUMNS), len(series_rows), len(series_rows))
            )
            reference_means = np.zeros_like(totals[1:3])
        a, b, n, moments = _compute_tile_moments(series_rows)
        n_before = totals[0, a, b]
        weight = n / (totals[0, a, b] + n)
        reference_means[:, a, b] = np.where(
            n_before > 0, reference_means[:, a, b], moments[:2]
        )
        deltas = moments[:2] - reference_means[:, a, b] - totals[1:3, a, b]
        corrections = deltas[[0, 1, 0]] * (n_before * weight) * deltas[[0, 1, 1]]
        totals[:, a, b] += np.vstack([n, deltas * weight, moments[2:] + corrections])
    items, (a, b) = np.array(
        [series["item"] for series in series_rows], dtype=object
    ), np.nonzero(totals[0])
    means = reference_means[:, a, b] + totals[1:3, a, b]
    stats = [
        totals[0, a, b],
        *means,
        *totals[3:, a, b],
        *(reference_means[:, a, b] - means + totals[1:3, a, b]),
    ]
    return dict(
        zip(["n", *MOMENT_COLUMNS, *REMAINDER_COLUMNS], stats),
        item_a=items[a],
        item_b=items[b],
    )


def _compute_tile_moments(series_rows: list[dict]) -> tuple[np.ndarray, ...]:
    """Return the indices, counts and moments of the item pairs that span one tile pair.

    ``sums[a, b]`` is the sum of item a's shifted values over the timestamps where item b is present.
    """
    seconds = np.unique(np.concatenate([series["seconds"] for series in series_rows]))
    values = np.full((len(series_rows), len(seconds)), np.nan)
    for row, series in zip(values, series_rows):
        row[np.searchsorted(seconds, series["seconds"])] = series["numbers"]
    medians = np.array(
        [np.sort(series["numbers"])[series["n"] // 2] for series in series_rows]
    )
    present = 1.0 - np.isnan(values)
    shifted = np.nan_to_num(values - medians[:, None])
    counts = present @ present.T
    sums = shifted @ present.T
    squares = shifted**2 @ present.T

    tiles = np.array([series["tile"] for series in series_rows])
    spans_tiles = (
        np.add.outer(tiles, tiles)
        == series_rows[0]["low_tile"] + series_rows[0]["high_tile"]
    )
    a, b = np.nonzero(np.triu(spans_tiles & (counts > 0), 1))
    n = counts[a, b]
    sum_a = sums[a, b]
    sum_b = sums[b, a]
    squares_a = squares[a, b] - sum_a**2 / n
    squares_b = squares[b, a] - sum_b**2 / n
    products = (shifted @ shifted.T)[a, b] - sum_a * sum_b / n
    moments = np.array(
        [medians[a] + sum_a / n, medians[b] + sum_b / n, squares_a, squares_b, products]
    )

    has_cancellation = (squares_a < CANCELLATION_THRESHOLD * squares[a, b]) | (
        squares_b < CANCELLATION_THRESHOLD * squares[b, a]
    )
    for pair_index in np.flatnonzero(has_cancellation):
        moments[:, pair_index] = _compute_direct_moments(
            values[[a[pair_index], b[pair_index]]]
        )

    return a, b, n, moments


def _compute_direct_moments(pair_values: np.ndarray) -> tuple[float, ...]:
    """Compute the moments of two rows of values. A constant row gets an exact mean and a sum of squares of exactly 0."""
    complete_pairs = pair_values[:, ~np.isnan(pair_values).any(axis=0)]
    shifted = complete_pairs - complete_pairs[:, :1]
    offsets = shifted.mean(axis=1)
    a, b = shifted - offsets[:, None]
    return *(complete_pairs[:, 0] + offsets), a @ a, b @ b, a @ b


def _merge_partial_moments(partial_moments: DataFrame) -> DataFrame:
    """Merge each pair's moments across block groups, shifting means by the largest group's to limit cancellation."""
    reference_means = partial_moments.groupBy(*PAIR_COLUMNS).agg(
        F.max_by(F.struct("mean_a", "mean_b"), "n").alias("origin")
    )
    n, origin = F.col("n"), F.col("origin")
    a, b = (
        F.col(f"mean_{side}") - origin[f"mean_{side}"] + F.col(f"rest_{side}")
        for side in "ab"
    )

    def merge_centred_sums(column: str, x: Column, y: Column) -> Column:
        return (
            F.sum(column) + F.sum(n * x * y) - F.sum(n * x) * F.sum(n * y) / F.sum(n)
        ).alias(column)

    return (
        Lookup(reference_means, PAIR_COLUMNS)
        .join(partial_moments, salt("n", *MOMENT_COLUMNS))
        .groupBy(*PAIR_COLUMNS)
        .agg(
            F.sum(n).cast("long").alias("n_pairs"),
            (F.sum(n * F.col("mean_a")) / F.sum(n)).alias("mean_a"),
            (F.sum(n * F.col("mean_b")) / F.sum(n)).alias("mean_b"),
            merge_centred_sums("squares_a", a, a),
            merge_centred_sums("squares_b", b, b),
            merge_centred_sums("products", a, b),
        )
    )

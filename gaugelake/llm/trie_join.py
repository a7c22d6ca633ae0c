"""Find all pairs of 64-bit values within a Hamming distance using a self-join of their binary trie.

Trie nodes are traversed in pairs while counting the bits in which their paths differ. A pair and its descendants are
pruned as soon as that count exceeds the maximum distance. The top of the trie is traversed by joining node tables, a
few bits at a time, until each subtree is small enough for one task; skewed prefixes are simply split further.
Tasks then traverse the remaining candidate subtree pairs bit by bit.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.batches import Arrays, map_batches
from gaugelake.llm.text import counts_to_offsets
from gaugelake.operators.lookup import Lookup, salt
from gaugelake.workspace import ScratchFolder, materialize

STRIDE = 4
MAX_SUBTREE = 1 << 16
PAIR_BATCH_SIZE = 1 << 16


def hamming_pairs(
    values: DataFrame, max_distance: int, max_subtree: int = MAX_SUBTREE
) -> DataFrame:
    """Return each pair ``a``, ``b`` of the distinct longs in ``value`` within Hamming distance ``max_distance`` once."""
    with ScratchFolder(values.sparkSession) as scratch:
        subtrees, pairs = _partition_trie(
            values.select("value"), max_distance, max_subtree, scratch
        )
        for side in "ab":
            side_subtrees = subtrees.select(
                F.col("node").alias(side), F.col("values").alias(f"{side}_values")
            )
            pairs = pairs.join(side_subtrees, side)

        def match_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
            for batch in batches:
                for sides in zip(batch["a_values"], batch["b_values"]):
                    left, right = (side.values.to_numpy() for side in sides)
                    yield from (
                        {"a": a, "b": b}
                        for a, b in find_subtree_matches(left, right, max_distance)
                    )

        # Subtree pairs are CPU-heavy relative to their size, so AQE must not coalesce these partitions.
        n_partitions = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        repartitioned = pairs.repartition(n_partitions, "a", "b").select(
            "a_values", "b_values"
        )
        return materialize(map_batches(repartitioned, match_subtrees, "a long, b long"))


def _node_at_depth(depth: int) -> Column:
    """Return each value's ancestor node at ``depth``: its prefix (``path``) in the high bits and their ``mask``."""
    mask = F.lit(-(1 << (64 - depth)) if depth else 0).cast("long")
    return F.struct(F.col("value").bitwiseAND(mask).alias("path"), mask.alias("mask"))


def _partition_trie(
    values: DataFrame, max_distance: int, max_subtree: int, scratch: ScratchFolder
) -> tuple[DataFrame, DataFrame]:
    """Partition the trie into subtrees (``node``, sorted ``values``) and find candidate subtree pairs ``a``, ``b``."""
    root = (
        values.sparkSession.range(1)
        .toDF("value")
        .select(_node_at_depth(0).alias("a"), _node_at_depth(0).alias("b"))
    )
    pairs = root
    assignments = values.select("value", _node_at_depth(0).alias("node")).limit(0)
    distance = F.bit_count(F.expr("(a.path ^ b.path) & a.mask & b.mask"))
    for depth in range(STRIDE, 65, STRIDE):
        with_nodes = values.select(
            "value",
            _node_at_depth(depth - STRIDE).alias("parent"),
            _node_at_depth(depth).alias("node"),
        )
        children = Lookup(
            with_nodes.groupBy("parent", "node").count(), ["parent", "node"], scratch
        )
        # Nodes that are already small enough have no children here, so the left join leaves them unchanged.
        for side in "ab":
            edges = children.facts.select(F.col("parent").alias(side), "node")
            pairs = pairs.join(edges, side, "left").withColumn(
                side, F.coalesce("node", side)
            )
            pairs = pairs.select("a", "b").filter(distance <= max_distance)

        with_counts = children.join(with_nodes, salt("value"))
        assignments = assignments.unionByName(
            with_counts.filter(F.col("count") <= max_subtree).select("value", "node")
        )
        if children.facts.filter(F.col("count") > max_subtree).isEmpty():
            break
        values = scratch.table(
            with_counts.filter(F.col("count") > max_subtree).select("value")
        )
        pairs = scratch.table(pairs)
    subtrees = assignments.groupBy("node").agg(
        F.sort_array(F.collect_list("value")).alias("values")
    )
    return subtrees, pairs.filter(F.col("a") <= F.col("b"))


def find_subtree_matches(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs within ``max_distance`` across two sorted subtrees, or within one if both are the same.

    A node is a range of the sorted values, split into children at the first value with the current bit set. The rows
    of a frontier are: left start, left end, right start, right end, and the Hamming distance so far.
    """
    is_self_join = left[0] == right[0]
    values = (left if is_self_join else np.concatenate([left, right])).view(np.uint64)
    zeros_before = {}
    stack = [
        (
            63,
            np.array(
                [[0], [len(left)], [len(values) - len(right)], [len(values)], [0]],
                np.int32,
            ),
        )
    ]
    while stack:
        bit, frontier = stack.pop()
        # When both nodes hold a single value, compute the distance directly instead of traversing further.
        is_leaf_pair = (frontier[1] - frontier[0] == 1) & (
            frontier[3] - frontier[2] == 1
        )
        if is_leaf_pair.any():
            a = values[frontier[0][is_leaf_pair]]
            b = values[frontier[2][is_leaf_pair]]
            if (is_match := (np.bitwise_count(a ^ b) <= max_distance) & (a != b)).any():
                yield a[is_match].view(np.int64), b[is_match].view(np.int64)
            frontier = frontier.take(np.flatnonzero(~is_leaf_pair), axis=1)
        if not frontier.size:
            continue

        if bit not in zeros_before:
            zeros_before[bit] = counts_to_offsets(
                values >> np.uint64(bit) & np.uint64(1) == 0
            ).astype(np.int32)
        a_start, a_end, b_start, b_end, distances = frontier
        zeros = zeros_before[bit].take(frontier[:4])
        a_bounds = a_start, a_start + zeros[1] - zeros[0], a_end
        b_bounds = b_start, b_start + zeros[3] - zeros[2], b_end
        children = []
        for a_bit, b_bit in ((0, 0), (1, 1), (0, 1), (1, 0)):
            child = (
                *a_bounds[a_bit : a_bit + 2],
                *b_bounds[b_bit : b_bit + 2],
                distances + (a_bit != b_bit),
            )
            is_candidate = (
                (child[0] < child[1])
                & (child[2] < child[3])
                & (child[4] <= max_distance)
            )
            candidate_idx = np.flatnonzero(is_candidate & (child[0] <= child[2]))
            children.append(np.stack([row.take(candidate_idx) for row in child]))
        next_frontier = np.concatenate(children, axis=1)
        batch_starts = range(0, next_frontier.shape[1], PAIR_BATCH_SIZE)
        stack.extend(
            (bit - 1, next_frontier[:, start : start + PAIR_BATCH_SIZE])
            for start in batch_starts
        )

"""Pack documents into training sequences using best-fit bin packing in bulk-synchronous passes.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language Modeling", 2024). Each
pass range-partitions and sorts the unassigned pieces together with the gaps (remaining capacity) of the open sequences,
by descending size. A scan in that order assigns each piece to the smallest available gap that fits it. When pieces
compete for a gap, the first in sort order is assigned to it and the rest fall back to the next gap. The gaps are then
updated, and passes repeat until every piece is assigned.

The scan is equivalent to bracket matching, with gaps as opening brackets and pieces as closing brackets. Each partition
can therefore be scanned independently, and unmatched rows are paired across partitions by nesting depth. Only counts
per size and per partition are collected to the driver.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.llm.batches import Arrays, flat_map_texts, map_batches, broadcast_model
from gaugelake.llm.documents import ColumnAliases, prepare_texts
from gaugelake.llm.text import counts_to_group_ids, ranges
from gaugelake.llm.tokens import Encoder, to_binary
from gaugelake.operators.lookup import Lookup
from gaugelake.workspace import ScratchFolder, materialize

CAPACITY = 4096

# A state row is either a piece (non-null ``piece_no``) or a sequence's gap. ``rank`` breaks ties between equal sizes.
STATE_SCHEMA = "size int, rank long, piece_no long, sequence_id long"
IS_PLACED = "piece_no IS NOT NULL AND sequence_id IS NOT NULL"


def split_into_pieces(
    docs: DataFrame, encoder: Encoder, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each document and split it into pieces of ``capacity`` tokens. The last piece may be shorter.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (token IDs as little-endian 32-bit integers).
    An empty text produces only the end token.
    """
    broadcast_encoder = broadcast_model(docs.sparkSession, encoder)

    def split_batch(texts: pa.Array) -> tuple[np.ndarray, Arrays]:
        ids, token_counts = broadcast_encoder.value.encode(texts)
        n_pieces = -(-token_counts // capacity)
        text_indices = counts_to_group_ids(n_pieces)
        pieces = ranges(0, n_pieces)
        lengths = np.minimum(token_counts[text_indices] - pieces * capacity, capacity)
        return text_indices, {
            "piece": pieces,
            "start": pieces * capacity,
            "length": lengths,
            "ids": to_binary(ids, lengths),
        }

    return flat_map_texts(
        prepare_texts(docs).select("doc_id", "text"),
        split_batch,
        "piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece to a sequence, adding ``sequence_id`` and ``offset`` columns.

    The input needs ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``. Every row, including each
    duplicate, is assigned exactly once. Sequences are filled contiguously from offset 0. The result is independent of
    the input partitioning.
    """
    aliases = ColumnAliases(pieces.drop("sequence_id", "offset"))
    numbered = materialize(
        aliases.rows.withColumn("piece_no", F.monotonically_increasing_id())
    )
    size = aliases["length"].cast("int")
    rank = F.xxhash64(aliases["doc_id"], aliases["piece"])
    state = numbered.select(
        size.alias("size"), rank.alias("rank"), "piece_no", _null_long("sequence_id")
    )

    with ScratchFolder(pieces.sparkSession) as scratch:
        placed, n_sequences = state.limit(0), 0
        while plan := _plan_pass(state, capacity):
            new_sequences = pieces.sparkSession.range(
                n_sequences, n_sequences + plan.n_new, 1, plan.n_new // 10**7 + 1
            )
            n_sequences += plan.n_new
            state = state.unionByName(
                _build_gap_rows(
                    new_sequences.select(
                        F.col("id").alias("sequence_id"), F.lit(capacity)
                    )
                )
            )
            updated = _match_pieces_to_gaps(
                _expand_gap_slots(state, plan), scratch
            ).unionByName(state.filter("piece_no IS NULL"))
            updated = scratch.table(_shrink_gaps(updated))
            placed, state = placed.unionByName(
                updated.filter(IS_PLACED)
            ), updated.filter(f"NOT ({IS_PLACED})")

        sequence_window = Window.partitionBy("sequence_id").orderBy(
            F.desc("size"), "rank", "piece_no"
        )
        offset = F.sum("size").over(sequence_window) - F.col("size")
        placements = Lookup(
            placed.select("piece_no", "sequence_id", offset.alias("offset")),
            ["piece_no"],
        )
    packed = placements.join(numbered).select(*aliases.neutral, "sequence_id", "offset")
    return packed.toDF(*aliases.names, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("members")
    concatenated_ids = F.aggregate(
        "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", concatenated_ids, "members.doc_id", "members.offset"
    ).toDF("sequence_id", "ids", "doc_ids", "offsets")


class PackingPass(NamedTuple):
    """Plan for one pass: the number of new sequences, the longest piece length and the maximum pieces per gap."""

    n_new: int
    longest: int
    max_slots: int


def _plan_pass(state: DataFrame, capacity: int) -> PackingPass | None:
    """Plan the next pass using a lower bound on the new sequences needed. Return None if all pieces are assigned."""
    piece_counts, gap_counts = np.zeros((2, capacity + 1), np.int64)
    for size, is_gap, count in (
        state.groupBy("size", F.col("piece_no").isNull()).count().collect()
    ):
        if size not in range(1, capacity + 1):
            raise ValueError(
                f"A piece of length {size} can't be packed into sequences of {capacity}"
            )
        (gap_counts if is_gap else piece_counts)[size] = count
    lengths = np.flatnonzero(piece_counts)
    sizes = np.arange(capacity + 1)
    if not len(lengths):
        return None

    def suffix_sums(values: np.ndarray) -> np.ndarray:
        return values[::-1].cumsum()[::-1][lengths]

    # Pieces of length >= L only fit gaps of size >= L, which gives lower bounds by piece count and by total size.
    n_fitting = np.array([gap_counts @ (sizes // length) for length in lengths])
    count_bounds = -(-(suffix_sums(piece_counts) - n_fitting) // (capacity // lengths))
    size_bounds = -(-suffix_sums((piece_counts - gap_counts) * sizes) // capacity)
    n_new = max(count_bounds.max(), size_bounds.max(), 0)

    gap_counts[capacity] += n_new
    longest, max_slots = lengths[-1], 1
    while (
        max_slots < capacity // longest
        and gap_counts @ np.minimum(sizes // longest, max_slots) < piece_counts.sum()
    ):
        max_slots *= 2
    return PackingPass(int(n_new), int(longest), max_slots)


def _null_long(name: str) -> Column:
    return F.lit(None).cast("long").alias(name)


def _build_gap_rows(remaining_capacity: DataFrame) -> DataFrame:
    """Convert (sequence ID, remaining capacity) pairs to state rows, skipping full sequences."""
    open_sequences = remaining_capacity.toDF("sequence_id", "size").filter("size > 0")
    rank = F.col("sequence_id").alias("rank")
    return open_sequences.select(
        F.col("size").cast("int"), rank, _null_long("piece_no"), "sequence_id"
    )


def _expand_gap_slots(state: DataFrame, plan: PackingPass) -> DataFrame:
    """Replicate each gap as many times as the longest piece fits in it, up to ``max_slots``, to need fewer passes."""
    n_slots = F.least(
        F.greatest(F.floor(F.col("size") / plan.longest), F.lit(1)),
        F.lit(plan.max_slots),
    )
    return state.withColumn(
        "size", F.explode(F.array_repeat("size", n_slots.cast("int")))
    )


def _match_pieces_to_gaps(state: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Return each piece with the ``sequence_id`` of its matched gap, or null if it is unmatched."""
    is_piece = F.col("piece_no").isNotNull()
    sort_keys = [F.desc("size"), is_piece, "rank"]
    partitioned = state.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    scanned = map_batches(partitioned, _match_partition, f"{STATE_SCHEMA}, depth long")
    scanned = scratch.table(scanned.withColumn("range", F.spark_partition_id()))

    is_sentinel = ~is_piece & F.col("sequence_id").isNull()
    final_depths = dict(scanned.filter(is_sentinel).select("range", "depth").collect())
    depth_offsets = np.cumsum(
        [
            0,
            *(
                final_depths.get(partition_id, 0)
                for partition_id in range(max(final_depths))
            ),
        ]
    )
    global_depth = F.from_json(F.lit(str(depth_offsets.tolist())), "array<long>")[
        F.col("range")
    ] + F.col("depth")
    # Gaps and pieces alternate at each depth, and a partition has at most one of each per depth.
    previous_gap = F.lag("sequence_id").over(
        Window.partitionBy(global_depth).orderBy("range", ~is_piece)
    )
    cross_partition = (
        scanned.filter(~is_sentinel & ~F.expr(IS_PLACED))
        .withColumn("sequence_id", previous_gap)
        .filter(is_piece)
    )
    return scanned.filter(IS_PLACED).unionByName(cross_partition).select(*state.columns)


def _shrink_gaps(state: DataFrame) -> DataFrame:
    """Subtract the sizes of newly assigned pieces from their gaps, and drop gaps with no capacity left."""
    is_gap = F.col("piece_no").isNull()
    sequence_window = Window.partitionBy(
        F.coalesce("sequence_id", F.bitwise_not("piece_no"))
    )
    remaining = (
        F.sum(F.when(is_gap, F.col("size")).otherwise(-F.col("size")))
        .over(sequence_window)
        .cast("int")
    )
    return state.withColumn(
        "size", F.when(is_gap, remaining).otherwise(F.col("size"))
    ).filter("size > 0")


def _match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
    """Match within one partition. Yield its pieces, its unused gaps and a sentinel row with the final ``depth``."""
    gap_stack, n_unmatched = [], 0
    for batch in batches:
        assigned_ids, depths = [], []
        for sequence_id in batch["sequence_id"].fill_null(-1).to_numpy().tolist():
            if sequence_id >= 0:
                gap_stack.append(sequence_id)
                continue
            depths.append(-n_unmatched)
            n_unmatched += not gap_stack
            assigned_ids.append(gap_stack.pop() if gap_stack else None)
        pieces = batch.filter(batch["piece_no"].is_valid())
        yield {name: pieces[name] for name in ("size", "rank", "piece_no")} | {
            "sequence_id": assigned_ids,
            "depth": depths,
        }
    null_columns = dict.fromkeys(
        ("size", "rank", "piece_no"), pa.nulls(len(gap_stack) + 1)
    )
    depths = np.append(np.arange(len(gap_stack)) + 1, len(gap_stack)) - n_unmatched
    yield null_columns | {"sequence_id": [*gap_stack, None], "depth": depths}

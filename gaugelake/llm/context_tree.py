"""Score texts by their code length under context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions, each with its own context tree over the preceding bytes. Every
node holds a Krichevsky-Trofimov estimate and assigns equal prior weight to being a leaf and to splitting further.
The prediction is the posterior mixture of all trees up to the maximum depth, given the training texts.

The trees are stored as DataFrames. Counts and weighted probabilities propagate bottom-up with one aggregation per
level, and mixture weights propagate top-down with one join per level. A node has at most 256 children, so there are
no hot keys.

An *n-gram* is packed into one integer: the context bytes, with the most recent in the most significant position, then
the predicted byte. A *node* uses the same encoding, with the last byte replaced by a 1 and the bits already coded.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.llm.counting import (
    MAX_BROADCAST_KEYS,
    count_training_keys,
    sum_by_document,
)
from gaugelake.llm.documents import DOCUMENT_KEY, doc_id, prepare_texts
from gaugelake.llm.text import counts_to_offsets
from gaugelake.workspace import ScratchFolder, materialize

DEPTH = 4

# Sentinel byte that never occurs in UTF-8. It pads the initial context and is coded once as the end-of-text marker.
BOUNDARY = b"\xff"


def score_context_tree(
    docs: DataFrame,
    is_training: Column,
    depth: int = DEPTH,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return each document's ``doc_id``, key, ``n_bytes``, ``bits``, ``bits_per_byte`` and ``log10_probability``.

    Texts are scored as ASCII-lowercased UTF-8 bytes plus an end-of-text marker, so even empty text has nonzero length.
    Without training data, each byte costs 8 bits. Duplicate rows all count in training but produce one output row.

    Args:
        is_training: Predicate on ``doc_id`` that selects the training texts. Scoring doesn't update the model.
        depth: Maximum context length, from 1 to 6 bytes.
    """
    if not 1 <= depth <= 6:
        raise ValueError(f"A context has 1 to 6 bytes, not {depth}")
    texts_df = prepare_texts(docs)
    extract_keys = partial(_extract_ngrams, depth)
    with ScratchFolder(docs.sparkSession) as scratch:
        ngram_counts_df = scratch.table(
            count_training_keys(texts_df, extract_keys, is_training)
        )
        code_lengths_df = materialize(
            _compute_code_lengths(ngram_counts_df, depth, scratch)
        )
    return sum_by_document(
        texts_df, extract_keys, code_lengths_df, max_broadcast_keys
    ).select(
        doc_id(),
        *DOCUMENT_KEY,
        F.col("n_keys").alias("n_bytes"),
        "bits",
        (F.col("bits") / F.col("n_keys")).alias("bits_per_byte"),
        (F.col("bits") * -math.log10(2)).alias("log10_probability"),
    )


def _extract_ngrams(depth: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    byte_strings = pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist()
    data = np.frombuffer((BOUNDARY * depth).join([b"", *byte_strings, b""]), np.uint8)
    ngrams = np.zeros(len(data) - depth, np.int64)
    for lag in (*range(1, depth + 1), 0):
        ngrams <<= 8
        ngrams |= data[depth - lag : len(data) - lag]
    # Only the first boundary byte after each text is coded; the rest are padding.
    counts = np.fromiter(map(len, byte_strings), np.int64, len(byte_strings)) + 1
    padding_indices = counts_to_offsets(counts + depth - 1)[1:, None] - np.arange(
        1, depth
    )
    return np.delete(ngrams, padding_indices.ravel()), counts


def _compute_code_lengths(
    ngram_counts_df: DataFrame, depth: int, scratch: ScratchFolder
) -> DataFrame:
    """Return each n-gram's ``key`` and count ``n``, with the code length of its last byte in ``bits``.

    N-grams that occur only outside the training set also get nodes. Their zero counts don't affect any probability.
    """
    decisions_df = _explode_bit_decisions(ngram_counts_df)
    count_aggs = [F.sum(name).alias(name) for name in ("zeros", "ones")]
    level_df = (
        decisions_df.groupBy("node")
        .agg(*count_aggs)
        .withColumn("log_weighted", _log_kt_probability())
    )
    level_dfs = []
    for _ in range(depth):
        parents_df = level_df.groupBy(_parent_node()).agg(
            *count_aggs, F.sum("log_weighted").alias("log_children")
        )
        level_df = scratch.table(
            _compute_node_weights(parents_df.withColumnRenamed("parent", "node"))
        )
        level_dfs.append(level_df)

    mixture_df = _update_mixture(
        level_dfs.pop().withColumns(
            {"p_zero": F.lit(0.0), "p_one": F.lit(0.0), "deferred": F.lit(1.0)}
        )
    )
    for level_df in reversed(level_dfs):
        mixture_df = _update_mixture(_join_parent_mixture(level_df, mixture_df))

    node_window = Window.partitionBy("parent", "node")
    leaf_columns = {
        name: F.sum(name).over(node_window) for name in ("zeros", "ones")
    } | {"is_leaf": F.lit(1.0)}
    predictions_df = _update_mixture(
        _join_parent_mixture(decisions_df, mixture_df).withColumns(leaf_columns)
    )
    probability = F.when(F.col("bit") == 1, F.col("p_one")).otherwise(F.col("p_zero"))
    return predictions_df.groupBy("key").agg(
        F.max("n").alias("n"), F.sum(-F.log2(probability)).alias("bits")
    )


def _explode_bit_decisions(ngram_counts_df: DataFrame) -> DataFrame:
    """Explode each n-gram into eight decisions, each with its deepest ``node``, its ``bit`` and its training counts."""
    bit_positions_df = ngram_counts_df.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.lit(7)))
    )
    node = F.expr("key & ~255 | shiftright(256 + (key & 255), place + 1)").alias("node")
    bit = F.getbit("key", "place")
    zeros = F.col("n_training") * (1 - bit)
    ones = F.col("n_training") * bit
    return bit_positions_df.select(
        "key", "n", node, bit.alias("bit"), zeros.alias("zeros"), ones.alias("ones")
    )


def _parent_node() -> Column:
    """Return the parent node's key: the same decision with the oldest context byte removed."""
    return F.expr("shiftleft(shiftright(node, 16), 8) | node & 255").alias("parent")


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma by Stirling's series after six recurrence steps. The error is below 1e-10 for x >= 0.5."""
    z = x + 6
    series = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / (z * z)) / (z * z)) / (z * z)
    ) / z
    rising_factorial = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)
    return (
        (z - 0.5) * F.log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - F.log(rising_factorial)
    )


def _log_kt_probability() -> Column:
    """Return the Krichevsky-Trofimov log probability of all bits observed at a node."""
    zeros = F.col("zeros") + 0.5
    ones = F.col("ones") + 0.5
    return (
        _log_gamma(zeros)
        + _log_gamma(ones)
        - _log_gamma(zeros + ones)
        - math.log(math.pi)
    )


def _compute_node_weights(nodes_df: DataFrame) -> DataFrame:
    """Average each node's own estimate with its children's. ``is_leaf`` is the posterior weight of its own estimate."""
    log_own = F.col("log_own")
    log_children = F.col("log_children")
    log_sum = F.greatest(log_own, log_children) + F.log1p(
        F.exp(-F.abs(log_own - log_children))
    )
    weights = [
        (log_sum - math.log(2)).alias("log_weighted"),
        F.exp(log_own - log_sum).alias("is_leaf"),
    ]
    return nodes_df.withColumn("log_own", _log_kt_probability()).select(
        "node", "zeros", "ones", *weights
    )


def _join_parent_mixture(nodes_df: DataFrame, mixture_df: DataFrame) -> DataFrame:
    """Join each node to its parent's mixture.

    Forces a sort-merge join, because a level that is small on disk can have too many nodes for the driver to broadcast.
    """
    parent_mixture_df = mixture_df.select(
        F.col("node").alias("parent"), "p_zero", "p_one", "deferred"
    )
    return nodes_df.select("*", _parent_node()).join(
        parent_mixture_df.hint("merge"), "parent"
    )


def _update_mixture(nodes_df: DataFrame) -> DataFrame:
    """Add each node's estimates to the mixture, scaled by its share of the weight its ancestors left (``deferred``)."""
    weight = F.col("deferred") * F.col("is_leaf") / (F.col("zeros") + F.col("ones") + 1)
    return nodes_df.withColumns(
        {
            "p_zero": F.col("p_zero") + weight * (F.col("zeros") + 0.5),
            "p_one": F.col("p_one") + weight * (F.col("ones") + 0.5),
            "deferred": F.col("deferred") * (1 - F.col("is_leaf")),
        }
    )

"""Group near-duplicate documents by SimHash fingerprint (Charikar, 2002).

Fingerprints are deduplicated first, so exact copies add no cost to the similarity join. A trie self-join finds edges
between the distinct fingerprints, and the groups are the connected components of the resulting graph.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gaugelake.llm.batches import Arrays, compute_text_metrics
from gaugelake.llm.counting import skew_join
from gaugelake.llm.documents import DOCUMENT_KEY, ColumnAliases, prepare_texts
from gaugelake.llm.text import counts_to_group_ids
from gaugelake.llm.trie_join import hamming_pairs
from gaugelake.operators.components import label_components
from gaugelake.operators.lookup import Lookup, salt
from gaugelake.operators.merge import first_row_per_key
from gaugelake.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a non-null text as a long. A bit is set if over half the shingles' XXH64 hashes set it.

    ASCII letters are lowercased, and every occurrence of a shingle is counted. A text with fewer than
    ``shingle_words`` words is treated as one shingle, and a text without words has fingerprint 0.
    """
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)

    def hash_shingles(text_bytes: bytes) -> np.ndarray:
        words = text_bytes.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        return np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
        )

    def compute_fingerprints(texts: pa.Array) -> Arrays:
        hashes = [*map(hash_shingles, texts.cast(pa.large_binary()).to_pylist())]
        shingle_counts = np.array([*map(len, hashes)])
        bin_offsets = counts_to_group_ids(shingle_counts) * 256
        hash_bytes = np.concatenate(hashes).view(np.uint8).reshape(-1, 8).T
        histograms = [
            np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
            for byte in hash_bytes
        ]
        is_set = (
            2 * np.hstack([histogram @ byte_to_bits for histogram in histograms])
            > shingle_counts[:, None]
        )
        return {
            "value": np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()
        }

    return compute_text_metrics(text, compute_fingerprints, "value long")["value"]


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum ID in its connected component).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Empty and null texts all belong
    to the same group. ``component_id`` is null only if every ID in the group is null.
    """
    fingerprints, clusters = _cluster_fingerprints(docs, shingle_words, max_distance)
    component_ids = Lookup(
        clusters.groupBy("component").agg(F.min("least_id").alias("component_id")),
        ["component"],
    )
    labels = materialize(
        component_ids.join(clusters, salt("node")).select("node", "n", "component_id")
    )
    labelled = skew_join(fingerprints.select("doc_id", "node"), labels, ["node"])
    return labelled.select("doc_id", F.col("node").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, choosing the minimum ID. Ties are broken by text hash, then by row hash."""
    fingerprints, clusters = _cluster_fingerprints(docs, shingle_words, max_distance)
    canonical_keys = (
        clusters.groupBy("component")
        .agg(F.min("first").alias("first"))
        .select("first.*")
    )
    aliases = ColumnAliases(docs)
    keyed_docs = aliases.rows.select("*", *aliases.document())

    duplicate_counts = fingerprints.groupBy(*DOCUMENT_KEY).count().filter("count > 1")
    canonical_keys = materialize(
        canonical_keys.join(duplicate_counts, DOCUMENT_KEY, "left")
    )
    deduplicated = Lookup(
        canonical_keys.filter("count IS NULL").drop("count"), DOCUMENT_KEY
    ).join(keyed_docs, how="left_semi")
    # Only rows with a duplicated canonical key need a tie-break. Handle them separately to avoid shuffling other texts.
    if not (
        duplicate_keys := canonical_keys.filter("count > 1").drop("count")
    ).isEmpty():
        tied_rows = Lookup(duplicate_keys, DOCUMENT_KEY).join(
            keyed_docs, how="left_semi"
        )
        deduplicated = deduplicated.unionByName(
            first_row_per_key(
                tied_rows,
                [F.xxhash64(F.to_json(F.struct(*aliases.neutral)))],
                DOCUMENT_KEY,
            )
        )
    return aliases.restore(deduplicated)


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Compute fingerprints and cluster them into connected components.

    Returns two DataFrames: one with each row's fingerprint as ``node``, and one with each distinct fingerprint's row
    count ``n``, ``first`` document key and ``component``.
    """
    node = simhash(F.col("text"), shingle_words).alias("node")
    fingerprints = materialize(
        prepare_texts(docs).select("doc_id", *DOCUMENT_KEY, node)
    )
    aggregations = [
        F.count("*").alias("n"),
        F.min("doc_id").alias("least_id"),
        F.min(F.struct(*DOCUMENT_KEY)).alias("first"),
    ]
    nodes = materialize(fingerprints.groupBy("node").agg(*aggregations))
    edges = hamming_pairs(nodes.select(F.col("node").alias("value")), max_distance)
    return fingerprints, label_components(nodes, edges)

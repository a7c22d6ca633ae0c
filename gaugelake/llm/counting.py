"""Count keys, such as words, across a corpus and join per-key statistics back to their occurrences.

Key frequencies in text are heavily skewed. A bounded number of the most frequent keys is therefore broadcast, and only
the remaining keys use a shuffle join. The result is exact for any number of keys, and no hot key is shuffled.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.batches import Arrays, flat_map_texts, map_batches, iter_text_slices
from gaugelake.llm.documents import DOCUMENT_KEY
from gaugelake.llm.text import mix64, counts_to_group_ids
from gaugelake.sources import raw
from gaugelake.workspace import UNCOMPRESSED_WRITE_OPTIONS, materialize, new_folder

KEYS_PER_PARTIAL_COUNT = 1 << 22
MAX_BROADCAST_KEYS = 1 << 20
MAX_HOT_KEYS = 1 << 16

# Maps a batch of texts to their 64-bit keys, in order, and the number of keys per text.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def count_keys(
    texts: DataFrame, extract_keys: KeyExtractor, group: Column | None = None
) -> DataFrame:
    """Return partial counts (``group``, ``key``, ``n``) for the caller to sum.

    ``group`` must be a non-null, low-cardinality integer.
    """

    def flush_counts(buffers: dict[int, list[np.ndarray]]) -> Iterator[Arrays]:
        while buffers:
            group_id, keys = buffers.popitem()
            keys = np.concatenate(keys)
            keys.sort()
            starts = np.flatnonzero(np.append(len(keys) > 0, keys[1:] != keys[:-1]))
            yield {
                "group": np.full(len(starts), group_id),
                "key": keys[starts],
                "n": np.diff(starts, append=len(keys)),
            }

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        buffers, n_buffered = defaultdict(list), 0
        for batch in batches:
            for group_id in pc.unique(batch["group"]).to_pylist():
                group_texts = batch["text"].filter(pc.equal(batch["group"], group_id))
                for text_slice in iter_text_slices(group_texts):
                    buffers[group_id].append(
                        extract_keys(group_texts[text_slice])[0].view(np.int64)
                    )
                    if (
                        n_buffered := n_buffered + len(buffers[group_id][-1])
                    ) >= KEYS_PER_PARTIAL_COUNT:
                        yield from flush_counts(buffers)
                        n_buffered = 0
        yield from flush_counts(buffers)

    grouped = texts.select(
        (F.lit(0) if group is None else group).cast("int").alias("group"), "text"
    )
    return map_batches(grouped, count_partition, "group int, key long, n long")


def count_training_keys(
    texts: DataFrame, extract_keys: KeyExtractor, is_training: Column
) -> DataFrame:
    """Count each ``key`` across all texts (``n``) and across the training texts (``n_training``)."""
    partial_counts = count_keys(
        texts, extract_keys, F.coalesce(is_training, F.lit(False))
    )
    return partial_counts.groupBy("key").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("group")).alias("n_training")
    )


def is_hot_key(key_stats: DataFrame, max_keys: int) -> Column:
    """Return a predicate on ``n`` that selects at most ``max_keys`` of the most frequent keys in ``key_stats``.

    Every other key accounts for less than ``2 / max_keys`` of all occurrences.
    """
    bit_length = F.length(F.bin("n"))
    for row in sorted(
        key_stats.groupBy(bit_length.alias("octave")).count().collect(), reverse=True
    ):
        max_keys -= row["count"]
        if max_keys < 0:
            return bit_length > row["octave"]
    return F.lit(True)


def skew_join(
    df: DataFrame, key_stats: DataFrame, on: Sequence[str], max_keys: int = MAX_HOT_KEYS
) -> DataFrame:
    """Inner join two materialized tables, using a broadcast join for the hot keys.

    ``key_stats`` must have one row per key and a column ``n`` with the key's count in ``df``.
    """
    is_hot = is_hot_key(key_stats, max_keys)
    hot_stats, on = key_stats.where(is_hot), list(on)
    cold_rows = df.join(F.broadcast(hot_stats.select(*on)), on, "left_anti")
    return df.join(F.broadcast(hot_stats), on).unionByName(
        cold_rows.join(key_stats.where(~is_hot), on)
    )


class _TaskLookupTable:
    """A bounded lookup table of doubles by ``key``. Tasks read it from shared storage, so the driver never holds it."""

    def __init__(self, key_stats: DataFrame):
        folder = new_folder(key_stats.sparkSession, "table")
        materialize(key_stats.hint("rebalance"), folder, **UNCOMPRESSED_WRITE_OPTIONS)
        self.files = [
            file for file in folder.children() if file.name.endswith(".parquet")
        ]

    @cached_property
    def loaded(self) -> tuple[pd.Index, list[np.ndarray]]:
        """The index of hashed keys and the value columns. Each column ends with a zero for missing keys (index -1)."""
        tables = []
        for file in self.files:
            with raw.open_file(file) as stream:
                tables.append(pq.ParquetFile(stream).read(use_threads=False))
        table = pa.concat_tables(tables)
        columns = [
            np.append(column.to_numpy(), 0)
            for column in table.drop_columns("key").columns
        ]
        return pd.Index(mix64(table["key"].to_numpy())), columns


def sum_by_document(
    texts: DataFrame,
    extract_keys: KeyExtractor,
    key_stats: DataFrame,
    max_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return one row per document with ``n_keys`` and each value column of ``key_stats`` summed over its keys.

    ``key_stats`` must be cheap to read and have ``key``, its count ``n`` and double columns for every key in the texts.
    """
    value_cols = key_stats.drop("key", "n").columns
    is_hot = is_hot_key(key_stats, max_keys)
    hot_lookup = _TaskLookupTable(key_stats.where(is_hot).drop("n"))

    def sum_hot_keys(batch: pa.Array) -> tuple[np.ndarray, Arrays]:
        """Return one row of partial sums per text, followed by one row per occurrence of a rare key."""
        index, columns = hot_lookup.loaded
        keys, counts = extract_keys(batch)
        text_ids = counts_to_group_ids(counts)
        positions = index.get_indexer(mix64(keys))
        rare_indices = np.flatnonzero(positions < 0)
        sums = {
            name: np.bincount(text_ids, column[positions], len(batch))
            for name, column in zip(value_cols, columns)
        }
        totals = sums | {"n_keys": counts, "copies": np.ones(len(batch), np.int32)}
        arrays = {
            name: np.pad(values, (0, len(rare_indices)))
            for name, values in totals.items()
        }
        arrays["key"] = np.pad(keys[rare_indices].view(np.int64), (len(batch), 0))
        return np.append(np.arange(len(batch)), text_ids[rare_indices]), arrays

    schema = ", ".join(
        [
            "key long, n_keys long, copies int",
            *(f"{name} double" for name in value_cols),
        ]
    )
    partials = flat_map_texts(texts.select(*DOCUMENT_KEY, "text"), sum_hot_keys, schema)
    # Partial-sum rows pass through the join unmatched, under synthetic keys, so that the texts are scanned only once.
    partials = partials.withColumn(
        "key",
        F.when(F.col("copies") == 0, F.col("key")).otherwise(F.xxhash64(*DOCUMENT_KEY)),
    )
    rare_stats = key_stats.where(~is_hot).select(
        "key", F.lit(0).alias("copies"), F.struct(*value_cols).alias("rare")
    )
    values = {name: F.coalesce(F.col("rare")[name], name) for name in value_cols} | {
        "n_keys": F.col("n_keys")
    }
    # Force a sort-merge join: rare-key statistics compress so well that Spark would broadcast millions of rows.
    grouped = partials.join(
        rare_stats.hint("merge"), ["key", "copies"], "left"
    ).groupBy(*DOCUMENT_KEY)
    summed = grouped.agg(
        *(
            (F.sum(value) / F.sum("copies")).alias(name)
            for name, value in values.items()
        )
    )
    return summed.withColumn("n_keys", F.col("n_keys").cast("long"))

"""Lookup joins for skewed data, where one item, file or other key may account for a large share of the rows.

Adaptive execution can't be relied on here: it doesn't split a skewed join whose other side comes straight from an
aggregation, nor one that is followed by an aggregation on the same key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from gaugelake.workspace import UNCOMPRESSED_WRITE_OPTIONS, ScratchFolder, materialize

BROADCAST_LIMIT_SETTING = "spark.gaugelake.lookup.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20
N_SALT_BUCKETS = 1024

# Per-row overhead of a broadcast hash table. For narrow rows, this is most of the table's size.
ROW_OVERHEAD_BYTES = 80


def salt(*columns: str) -> Column:
    """Return a hash salt to use as ``spread_by`` for rows that differ in ``columns`` and have no natural bucket."""
    return F.pmod(F.xxhash64(*columns), F.lit(N_SALT_BUCKETS))


class Lookup:
    """A lookup table with few rows per join key ``on``, materialized once and measured.

    It is broadcast only if its measured size is within the limit. Otherwise the join is salted with a column that
    spreads each key's rows, such as their day, and lookup rows are replicated only for the salt values that occur.
    """

    def __init__(
        self, facts: DataFrame, on: Sequence[str], scratch: ScratchFolder | None = None
    ):
        spark = facts.sparkSession
        folder = (scratch or ScratchFolder(spark)).new_folder()
        self.on = list(on)
        self.facts = materialize(
            facts.observe(metrics := Observation(), F.count("*").alias("n_rows")),
            folder,
            **UNCOMPRESSED_WRITE_OPTIONS,
        )
        n_bytes = folder.n_bytes() + ROW_OVERHEAD_BYTES * metrics.get["n_rows"]
        self.is_small = n_bytes <= int(
            spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
        )

    def join(
        self, df: DataFrame, spread_by: Column | None = None, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` (left side) with the lookup. ``spread_by`` is a non-null salt; omit it if keys have few rows."""
        if self.is_small:
            return df.join(F.broadcast(self.facts), self.on, how)
        if spread_by is None:
            return df.join(self.facts, self.on, how)
        salted = df.withColumn("_salt", spread_by)
        salted_key = [*self.on, "_salt"]
        replicated = salted.select(*salted_key).distinct().join(self.facts, self.on)
        return salted.join(replicated, salted_key, how).drop("_salt")

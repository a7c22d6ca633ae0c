"""Detect and join hot keys: keys with too many rows for one task, such as an item's readings with a null timestamp.

Hot keys are detected by sampling. The sample only selects between two exact methods, so it never affects results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.schema import KEY_COLUMNS

HOT_KEY_ROWS = 200_000
SAMPLED_PER_HOT_KEY = 20
HASH_SLOTS = 1 << 16


def hot_keys(df: DataFrame, hot_key_rows: int = HOT_KEY_ROWS) -> Column | None:
    """Return a predicate matching keys with about ``hot_key_rows`` rows or more, or ``None`` if there are none.

    The predicate tests hash slots to bound the data collected to the driver, so it also matches other keys in them.
    """
    fraction = min(1.0, SAMPLED_PER_HOT_KEY / hot_key_rows)
    slot = F.pmod(F.xxhash64(*KEY_COLUMNS), F.lit(HASH_SLOTS))
    key_counts = (
        df.select(*KEY_COLUMNS).sample(fraction, seed=0).groupBy(*KEY_COLUMNS).count()
    )
    frequent_keys = key_counts.filter(F.col("count") >= fraction * hot_key_rows)
    hot_slots = [row[0] for row in frequent_keys.select(slot).distinct().collect()]
    return slot.isin(hot_slots) if hot_slots else None


def join_by_key(
    df: DataFrame,
    lookup_df: DataFrame,
    spread_by: Column,
    how: str,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join ``df`` (left side) with a ``lookup_df`` of any size that has one row per key. Null timestamps match.

    Hot keys are salted with the integer ``spread_by``, and their lookup rows are replicated for each salt that occurs.
    """

    def with_join_key(table: DataFrame) -> DataFrame:
        return table.withColumn("_key", F.struct(*KEY_COLUMNS)).drop(*KEY_COLUMNS)

    is_hot = hot_keys(df, hot_key_rows)
    if is_hot is None:
        joined = with_join_key(df).join(with_join_key(lookup_df), "_key", how)
    else:
        salted = df.withColumn("_part", F.when(is_hot, spread_by).otherwise(0))
        salted_keys = (
            with_join_key(salted.filter(is_hot)).select("_key", "_part").distinct()
        )
        hot_lookup = salted_keys.join(with_join_key(lookup_df.filter(is_hot)), "_key")
        regular_lookup = with_join_key(lookup_df.filter(~is_hot)).withColumn(
            "_part", F.lit(0)
        )
        joined = with_join_key(salted).join(
            regular_lookup.unionByName(hot_lookup), ["_key", "_part"], how
        )
    return joined.select("_key.*", "*").drop("_key", "_part")

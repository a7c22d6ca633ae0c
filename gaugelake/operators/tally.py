"""Conditional row counts across multiple DataFrames."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_flags(
    group_by: Sequence[Column | str], *tables: tuple[DataFrame, Mapping[str, Column]]
) -> DataFrame:
    """Count the rows of each table that match each of its named conditions, grouped by ``group_by``.

    Using a union instead of a join needs only one small shuffle, and groups missing from a table get a count of 0.
    """
    flagged_dfs = [
        df.select(*group_by, *(flag.alias(name) for name, flag in flags.items()))
        for df, flags in tables
    ]
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        flagged_dfs,
    )
    key_columns = union_df.columns[: len(group_by)]
    flag_columns = union_df.columns[len(group_by) :]
    return union_df.groupBy(*key_columns).agg(
        *(F.count_if(name).alias(name) for name in flag_columns)
    )

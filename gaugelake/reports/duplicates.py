"""Reports on duplicate keys and the files that share them. Both reports take parsed staged rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.operators.components import label_components
from gaugelake.operators.hot_keys import HOT_KEY_ROWS, join_by_key
from gaugelake.operators.lookup import salt
from gaugelake.reports.store import has_conflicting_values
from gaugelake.schema import KEY_COLUMNS
from gaugelake.workspace import materialize

SMALL_SET_MAX_FILES = 32


def find_duplicate_conflicts(
    staged_df: DataFrame, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return the keys with conflicting values, along with what keep-first and keep-last deduplication would store."""
    conflicting_keys_df = (
        staged_df.groupBy(*KEY_COLUMNS)
        .agg(has_conflicting_values().alias("is_disputed"))
        .filter("is_disputed")
    )
    row_struct = F.struct("seq_no", "reading_value", "source_file")
    first_row = F.min(row_struct)
    last_row = F.max(row_struct)
    return (
        join_by_key(
            staged_df, conflicting_keys_df, salt("seq_no"), "left_semi", hot_key_rows
        )
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(F.array("reading_value")).alias("n_values"),
            F.count_distinct("source_file").alias("n_files"),
            first_row["reading_value"].alias("first_reading"),
            first_row["source_file"].alias("first_file"),
            last_row["reading_value"].alias("last_reading"),
            last_row["source_file"].alias("last_file"),
        )
    )


def group_overlapping_files(
    source_files_df: DataFrame,
    staged_df: DataFrame,
    small_set_max_files: int = SMALL_SET_MAX_FILES,
) -> DataFrame:
    """Group source files into connected components, linking files with non-null values for a key in ``staged_df``.

    Files in a component must be reloaded together for duplicates to resolve as before. The result also includes each
    file's exact number of direct neighbours. Sets of more than ``small_set_max_files`` files are counted without
    generating all file pairs.
    """
    members_df = materialize(_build_file_sets(staged_df))
    edges_df = members_df.select(
        F.col("source_file").alias("a"), F.col("least_file").alias("b")
    )
    nodes_df = source_files_df.select(F.col("source_file").alias("node")).distinct()
    components_df = label_components(nodes_df, edges_df.distinct()).toDF(
        "source_file", "group_file", "group_size"
    )
    result_df = components_df.join(
        _count_neighbours(members_df, small_set_max_files), "source_file", "left"
    ).fillna({"n_neighbours": 0})
    return result_df.select("source_file", "n_neighbours", "group_file", "group_size")


def _hash_set(column_name: str) -> Column:
    """Return an aggregate that hashes a set of distinct values to 128 bits without collecting them."""
    return F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(half), column_name)).alias(half)
            for half in ("high", "low")
        )
    )


def _build_file_sets(staged_df: DataFrame) -> DataFrame:
    """Return one row per member of each set of files sharing a key, deduplicating sets as many keys repeat them."""
    has_time, has_item, has_value = (
        F.col(name).isNotNull() for name in (*KEY_COLUMNS, "reading_value")
    )
    key_files_df = (
        staged_df.filter(has_time & has_item & has_value)
        .select(*KEY_COLUMNS, "source_file")
        .distinct()
    )
    keys_df = key_files_df.groupBy(*KEY_COLUMNS).agg(
        _hash_set("source_file").alias("file_set"),
        F.count("*").alias("n_files"),
        F.min("source_file").alias("least_file"),
    )
    shared_keys_by_set = keys_df.filter(F.col("n_files") > 1).groupBy(
        "file_set", "n_files", "least_file"
    )
    representative_keys_df = shared_keys_by_set.agg(
        F.min(F.struct(*KEY_COLUMNS)).alias("key")
    ).select("file_set", "n_files", "least_file", "key.*")
    return key_files_df.join(representative_keys_df, list(KEY_COLUMNS)).drop(
        *KEY_COLUMNS
    )


def _count_neighbours(members_df: DataFrame, small_set_max_files: int) -> DataFrame:
    """Count the other files that share a set with each file. Only small sets are self-joined into file pairs."""
    small_sets_df = members_df.filter(F.col("n_files") <= small_set_max_files)
    large_sets_df = members_df.filter(F.col("n_files") > small_set_max_files)
    other_files_df = small_sets_df.select(
        "file_set", F.col("source_file").alias("other_file")
    )
    joined_df = small_sets_df.join(other_files_df, "file_set").filter(
        F.col("source_file") != F.col("other_file")
    )
    pairs_df = (
        joined_df.select("source_file", "other_file")
        .distinct()
        .withColumn("n", F.lit(1))
    )
    counts_df = (
        pairs_df
        if large_sets_df.isEmpty()
        else _add_large_sets(pairs_df, large_sets_df)
    )
    return counts_df.groupBy("source_file").agg(F.sum("n").alias("n_neighbours"))


def _add_large_sets(pairs_df: DataFrame, large_sets_df: DataFrame) -> DataFrame:
    """Return partial neighbour counts ``n`` for each file, from three disjoint sources.

    A file's largest set is counted from its size alone. Its other large sets contribute whole *cohorts*: groups of
    files that belong to exactly the same large sets. ``pairs_df`` contributes any neighbours not already counted.
    """
    largest_set = F.max_by("file_set", F.struct("n_files", "file_set")).alias("largest")
    agg_exprs = (
        _hash_set("file_set").alias("cohort"),
        largest_set,
        (F.max("n_files") - 1).alias("n"),
    )
    largest_set_counts_df = materialize(
        large_sets_df.groupBy("source_file").agg(*agg_exprs)
    )
    cohorts_df = largest_set_counts_df.drop("n")

    cohort_sizes_df = (
        large_sets_df.join(cohorts_df, "source_file")
        .groupBy("file_set", "cohort", "largest")
        .agg(F.count("*").alias("n"))
    )
    set_cohorts_df = cohort_sizes_df.select(
        "file_set", F.col("cohort").alias("other_cohort"), "n"
    )

    def exclude_largest_set(df: DataFrame) -> DataFrame:
        return df.join(
            set_cohorts_df.withColumnRenamed("file_set", "largest"),
            ["largest", "other_cohort"],
            "left_anti",
        )

    cohort_pairs_df = (
        cohort_sizes_df.filter(F.col("file_set") != F.col("largest"))
        .drop("n")
        .join(set_cohorts_df, "file_set")
    )
    neighbour_cohorts_df = materialize(
        exclude_largest_set(cohort_pairs_df.drop("file_set").distinct()).drop("largest")
    )
    other_cohorts_df = cohorts_df.select("source_file", "cohort").toDF(
        "other_file", "other_cohort"
    )
    pairs_with_cohorts_df = pairs_df.join(cohorts_df, "source_file", "left").join(
        other_cohorts_df, "other_file", "left"
    )
    remaining_pairs_df = exclude_largest_set(pairs_with_cohorts_df).join(
        neighbour_cohorts_df, ["cohort", "other_cohort"], "left_anti"
    )

    partial_counts = (
        largest_set_counts_df,
        cohorts_df.join(neighbour_cohorts_df, "cohort"),
        remaining_pairs_df,
    )
    return reduce(
        DataFrame.union, (df.select("source_file", "n") for df in partial_counts)
    )

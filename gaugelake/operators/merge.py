"""Deduplicate to one row per timestamp and item, within a batch and across loads. Null timestamps compare equal."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.operators.hot_keys import HOT_KEY_ROWS, hot_keys
from gaugelake.operators.lookup import Lookup
from gaugelake.operators.months import in_month_time_ranges, collect_months, with_month
from gaugelake.operators.sizing import n_tasks
from gaugelake.schema import KEY_COLUMNS, MONTH_COLUMNS

# The month is redundant in the key, but it tells Spark that rows are sorted by the store's partition columns.
PARTITIONED_KEY = (*MONTH_COLUMNS, *KEY_COLUMNS)


def first_row_per_key(
    df: DataFrame, order: Sequence[Column], key: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Return the first full row for each key, sorted by ``order``.

    Spark plans this as a window group limit on both sides of the shuffle: a task sends at most one row per key, so a
    heavily duplicated key costs no more than any other.
    """
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def first_row_per_reading(
    df: DataFrame, order: Sequence[Column], hot_key_rows: int | None = HOT_KEY_ROWS
) -> DataFrame:
    """Apply ``first_row_per_key`` to readings that are cheap to scan, bounding the number of rows each task sorts.

    The group limit before the shuffle sorts everything a task has scanned, so large inputs use it only for hot keys.
    Other rows are shuffled unsorted, partitioned by item and hour, which also keeps similar rows together.
    Detecting hot keys takes an extra scan; pass ``hot_key_rows=None`` to skip it if there are known to be none.
    """
    if not (n_partitions := n_tasks(df)):
        return first_row_per_key(df, order)
    is_hot = None if hot_key_rows is None else hot_keys(df, hot_key_rows)
    regular_rows = df if is_hot is None else df.filter(~is_hot)
    # Partition by the expression, not its column, so Spark still knows the partitioning once the column is dropped.
    partitioned = regular_rows.repartition(n_partitions, hour_slot()).select(
        "*", hour_slot()
    )
    deduplicated = first_row_per_key(partitioned, order, ["_slot", *KEY_COLUMNS]).drop(
        "_slot"
    )
    return (
        deduplicated
        if is_hot is None
        else deduplicated.unionByName(first_row_per_key(df.filter(is_hot), order))
    )


def epoch_hour() -> Column:
    """Return ``reading_time`` as whole hours since the Unix epoch."""
    return F.unix_date(F.to_date("reading_time")) * 24 + F.hour("reading_time")


def hour_slot() -> Column:
    """Return ``_slot``, a hash shared by all readings with the same item and hour."""
    return F.xxhash64(epoch_hour(), "item").alias("_slot")


def input_order(column: str, keep: str = "first") -> list[Column]:
    """Return the sort order that ranks the ``first`` or ``last`` row by ``column`` highest, with nulls last."""
    return [{"first": F.asc_nulls_last, "last": F.desc_nulls_last}[keep](column)]


def deduplicate(
    df: DataFrame, keep: str = "first", order_column: str = "seq_no"
) -> DataFrame:
    """Keep the ``first`` or ``last`` row for each key in input order, regardless of its value and ``created_at``."""
    return first_row_per_key(df, input_order(order_column, keep))


def stored_tiebreak_order() -> list[Column]:
    """Return tiebreakers for stored rows with equal key and ``created_at``, so results never depend on file order."""
    return [F.desc("source_file"), F.desc_nulls_last("reading_value")]


def latest_first_order() -> list[Column]:
    return [F.desc("created_at"), *stored_tiebreak_order()]


def current_rows(
    readings: DataFrame, hot_key_rows: int | None = HOT_KEY_ROWS
) -> DataFrame:
    """Return the row from the latest load for each key."""
    return first_row_per_reading(readings, latest_first_order(), hot_key_rows)


def deduplicate_batch(
    batch: DataFrame,
    precedence: Sequence[Column] = (),
    key: Sequence[str] = KEY_COLUMNS,
) -> DataFrame:
    """Deduplicate a batch, keeping the row with the highest merge priority for each key."""
    return first_row_per_key(
        batch, [F.desc("created_at"), *precedence, *stored_tiebreak_order()], key
    )


def deduplicate_for_write(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Apply ``first_row_per_key`` with one shuffle and sort that also cluster the store's files by time range.

    All duplicates of a key go to one task, so deduplicate beforehand if there may be very many.
    """
    return first_row_per_key(
        with_month(df).repartitionByRange(*PARTITIONED_KEY), order, PARTITIONED_KEY
    )


def union_stored_and_new(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Union stored and new rows with an ``is_new`` flag. Columns missing from one side are filled with nulls."""
    flagged_new = new.withColumn("is_new", F.lit(True))
    return stored.withColumn("is_new", F.lit(False)).unionByName(
        flagged_new, allowMissingColumns=True
    )


def merge_order(precedence: Sequence[Column] = ()) -> list[Column]:
    """Return the sort order that ranks the stored and new rows of a key."""
    return [
        F.desc("created_at"),
        *precedence,
        F.desc("is_new"),
        *stored_tiebreak_order(),
    ]


def merge_latest(
    stored: DataFrame, new: DataFrame, precedence: Sequence[Column] = ()
) -> DataFrame:
    """Upsert ``new`` into ``stored``, keeping each key's row with the latest ``created_at``, even if its value is null.

    Ties are broken by ``precedence``, then in favour of the new row. A batch with a single ``created_at`` therefore
    needs no separate deduplication: pass its input order and one shuffle does both.
    """
    return first_row_per_reading(
        union_stored_and_new(stored, new), merge_order(precedence)
    ).drop("is_new")


def merge_for_write(
    stored: DataFrame, new: DataFrame, precedence: Sequence[Column] = ()
) -> DataFrame:
    """Merge ``deduplicate_batch`` output like ``merge_latest``, clustered by month. Stored rows are shuffled once."""
    return deduplicate_for_write(
        union_stored_and_new(stored, new), merge_order(precedence)
    ).drop("is_new")


def prune_stored_rows(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return a small superset of the stored rows that share a key with ``batch``, without shuffling the store.

    The scan prunes other months. Other items and hours are filtered out too, if the batch's are few enough to broadcast.
    """
    hour = epoch_hour().alias("hour")
    slot = hour_slot()
    batch_slots = Lookup(
        batch.groupBy(slot, hour).agg(F.min("reading_time").alias("first_time")),
        ["_slot"],
    )
    pruned = stored.filter(
        in_month_time_ranges(collect_months(batch_slots.facts, "first_time"))
    )
    return (
        batch_slots.join(pruned.select("*", slot), how="left_semi").drop("_slot")
        if batch_slots.is_small
        else pruned
    )


def build_change_feed(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the changes that merging each key's first ``batch`` row (by ``seq_no``) would make to the store.

    ``change`` is ``insert`` for a new key, ``stale`` if the stored row is newer, ``refresh`` if only ``created_at``
    would change and ``update`` otherwise. One aggregation selects the row from each side, and only the stored rows
    kept by ``prune_stored_rows`` reach its shuffle.
    """
    is_new = F.col("is_new")
    by_key = union_stored_and_new(prune_stored_rows(stored, batch), batch).groupBy(
        *KEY_COLUMNS
    )
    versions = by_key.agg(
        F.max(
            F.when(~is_new, F.struct("created_at", "source_file", "reading_value"))
        ).alias("old"),
        F.min(F.when(is_new, F.struct("seq_no", "created_at", "reading_value"))).alias(
            "new"
        ),
    )
    old, new = F.col("old"), F.col("new")
    change = (
        F.when(old.isNull(), "insert")
        .when(old["created_at"] > new["created_at"], "stale")
        .when(old["reading_value"].eqNullSafe(new["reading_value"]), "refresh")
        .otherwise("update")
    )
    return versions.filter(new.isNotNull()).select(
        *KEY_COLUMNS,
        change.alias("change"),
        old["reading_value"].alias("old_value"),
        new["reading_value"].alias("new_value"),
        old["created_at"].alias("old_created_at"),
        new["created_at"].alias("new_created_at"),
    )

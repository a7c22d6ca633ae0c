"""Consolidate the history of a renamed or renumbered sensor under one canonical item."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.operators.lookup import Lookup, salt
from gaugelake.operators.merge import latest_first_order, deduplicate_for_write
from gaugelake.reports.items import find_item_families
from gaugelake.schema import MONTH_COLUMNS
from gaugelake.sources.side_table import SideTable
from gaugelake.sources.store import ReadingStore
from gaugelake.workspace import ScratchFolder


def unify_items(store: ReadingStore, renames: SideTable = SideTable()) -> DataFrame:
    """Map each sensor's rows to its most recently loaded item, recording ``item`` and ``new_item`` in ``renames``.

    A sensor is a connected component of items with the same unit, linked by shared ids or names. If renaming creates
    duplicate keys, the row from the latest load is kept. Only month partitions with a renamed item are rewritten.
    """
    store.recover()
    with ScratchFolder(store.spark) as scratch:
        item_months = scratch.table(
            store.read()
            .groupBy("item", *MONTH_COLUMNS)
            .agg(F.max("created_at").alias("created_at"))
        )
        families = find_item_families(item_months, same_unit=True).filter(
            F.col("family_size") > 1
        )
        members = scratch.table(item_months.join(families, "item"))
        latest_items = members.groupBy("family").agg(
            F.max(F.struct("created_at", "item"))["item"].alias("new_item")
        )
        renamed_items = (
            Lookup(latest_items, ["family"], scratch)
            .join(members, salt("item"))
            .filter("item != new_item")
        )
        item_mapping = renames.add(
            renamed_items.select("item", "new_item").distinct(), "replaced items"
        )

        def apply_renames(stored_df: DataFrame) -> DataFrame:
            joined_df = Lookup(item_mapping, ["item"], scratch).join(
                stored_df, salt("reading_time"), "left"
            )
            return deduplicate_for_write(
                joined_df.withColumn("item", F.coalesce("new_item", "item")),
                latest_first_order(),
            )

        if months := {
            tuple(month)
            for month in renamed_items.select(*MONTH_COLUMNS).distinct().collect()
        }:
            store.update(months, apply_renames)
    return item_mapping

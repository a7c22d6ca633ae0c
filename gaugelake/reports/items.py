"""Reports on a store's items, including sensors split across several items by name or ID changes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.functions.items import extract_item_fields
from gaugelake.functions.values import is_numeric
from gaugelake.operators.components import label_components
from gaugelake.operators.lookup import Lookup, salt
from gaugelake.operators.merge import current_rows
from gaugelake.reports.store import time_span_aggs
from gaugelake.workspace import materialize


def build_item_catalog(readings: DataFrame) -> DataFrame:
    """Return each item's ID, name and unit, with the counts and time span of its current rows."""
    item_stats = (
        current_rows(readings)
        .groupBy("item")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("reading_value").alias("n_values"),
            F.count_if(is_numeric(F.col("reading_value"))).alias("n_numeric"),
            F.count_distinct("reading_value").alias("n_distinct"),
            F.count_distinct("source_file").alias("n_files"),
            *time_span_aggs(),
        )
    )
    return item_stats.select(
        "item", *extract_item_fields(F.col("item")), *item_stats.columns[1:]
    )


def detect_header_drift(readings: DataFrame) -> DataFrame:
    """Find item IDs stored under multiple names or units, and number their variants in order of first appearance."""
    time_spans = (
        readings.filter(F.col("reading_time").isNotNull())
        .groupBy("item")
        .agg(*time_span_aggs())
    )
    variants = time_spans.select("*", *extract_item_fields(F.col("item"))).filter(
        F.col("item_id") != ""
    )
    id_window = Window.partitionBy("item_id").orderBy("first_time", "item")

    def has_changed(column: str) -> Column:
        return F.col(column) != F.lag(column).over(id_window)

    name_changed = has_changed("item_name")
    unit_changed = has_changed("item_unit")
    changes = variants.select(
        "item_id",
        F.row_number().over(id_window).alias("variant_no"),
        "item",
        "first_time",
        "last_time",
        F.when(name_changed & unit_changed, "both")
        .when(name_changed, "name")
        .when(unit_changed, "unit")
        .alias("changed"),
        F.lead("item").over(id_window).alias("next_item"),
    )
    return changes.filter(
        (F.col("variant_no") > 1) | F.col("next_item").isNotNull()
    ).drop("next_item")


def find_item_families(df: DataFrame, same_unit: bool = False) -> DataFrame:
    """Group items into families: connected components over shared IDs and names, labelled by their minimum item.

    Each item gets an edge only to the minimum item with its ID and the minimum with its name, avoiding all-pairs edges.
    With ``same_unit``, items with different units are never linked.
    """
    nodes = materialize(df.select(F.col("item").alias("node")).distinct())
    item_fields = nodes.select("node", *extract_item_fields(F.col("node")))
    unit = (F.col("item_unit") if same_unit else F.lit("")).alias("unit")
    join_keys = ["unit", "kind", "label"]
    labels = item_fields.select(
        "node",
        unit,
        F.posexplode(F.array("item_id", "item_name")).alias("kind", "label"),
    )
    labels = labels.filter(F.col("label") != "")
    representatives = labels.groupBy(*join_keys).agg(
        F.min("node").alias("b"), F.count("*").alias("n_items")
    )
    edges = Lookup(representatives.filter(F.col("n_items") > 1), join_keys).join(
        labels, salt("node")
    )
    families = label_components(
        nodes, edges.select(F.col("node").alias("a"), "b").distinct()
    )
    return families.toDF("item", "family", "family_size")

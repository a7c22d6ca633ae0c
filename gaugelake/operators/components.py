"""Connected components, by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations grows with the
logarithm of a component's size, not with its diameter, and the number of edges never grows. Between iterations, each
task also compresses paths within its own partition using union-find.
"""

from collections.abc import Iterator
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.operators.lookup import Lookup, salt
from gaugelake.operators.tasks import map_records
from gaugelake.workspace import checkpoint

LINKS_PER_CONTRACTION = 500_000


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component`` (minimum node) and ``component_size`` to distinct ``node`` rows, given edges ``a``, ``b``."""
    links = edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
    )
    links = checkpoint(
        _contract_partitions(links.filter(F.col("node") != F.col("parent")))
    )
    while not _is_star_forest(links):
        links = checkpoint(_contract_partitions(_small_star(_large_star(links))))

    sizes = links.groupBy(F.col("parent").alias("component")).agg(
        (F.count("*") + 1).alias("component_size")
    )
    labelled = nodes.join(links, "node", "left").withColumn(
        "component", F.coalesce("parent", "node")
    )
    with_sizes = Lookup(sizes, ["component"]).join(labelled, salt("node"), "left")
    return with_sizes.select(
        *nodes.columns,
        "component",
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )


def _with_min_parent(links: DataFrame, endpoint: str) -> DataFrame:
    """Add ``least``: the minimum parent of each link's ``endpoint``, or null if it has none."""
    min_parents = links.groupBy(F.col("node").alias(endpoint)).agg(
        F.min("parent").alias("least")
    )
    return Lookup(min_parents, [endpoint]).join(links, salt("node", "parent"), "left")


def _large_star(links: DataFrame) -> DataFrame:
    """Link every node to the minimum neighbour of its parent."""
    return _with_min_parent(links, "parent").select(
        "node", F.coalesce("least", "parent").alias("parent")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Keep each node's minimum parent, and link its other parents to that one."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        _with_min_parent(links, "node")
        .select(child.alias("node"), F.col("least").alias("parent"))
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one link."""
    endpoints = links.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n_links")
    )
    return degrees.filter((F.col("is_child") == 1) & (F.col("n_links") > 1)).isEmpty()


def _contract_partitions(links: DataFrame) -> DataFrame:
    def union_find(records: Iterator[dict]) -> Iterator[dict]:
        for chunk in batched(records, LINKS_PER_CONTRACTION):
            parents = {}
            for link in chunk:
                low, high = sorted(
                    (
                        _find_root(parents, link["node"]),
                        _find_root(parents, link["parent"]),
                    )
                )
                if low != high:
                    parents[high] = low
            yield from (
                {"node": node, "parent": _find_root(parents, node)} for node in parents
            )

    return map_records(links, union_find, links.schema)


def _find_root(parents: dict, node):
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node

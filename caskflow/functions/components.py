"""Connected sets of a graph given as links, found with joins and grouped minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hub_links(rows: DataFrame, key: str, node: str) -> DataFrame:
    """Link the nodes that share a key to the smallest of them: one row (node, hub) per node
    and hub, so a key shared by n nodes costs n links and never n * n."""
    hubs = (rows.groupBy(key).agg(F.min(node).alias("hub"), F.max(node).alias("_last"))
            .where(F.col("hub") != F.col("_last")).drop("_last"))
    return rows.join(hubs, key).where(F.col(node) != F.col("hub")).select(node, "hub").distinct()


def _settled(pairs: DataFrame) -> bool:
    """Whether each node has one root and no root has a root itself."""
    roots = pairs.groupBy("node").agg(F.min("root").alias("root"), F.max("root").alias("_last"))
    chained = roots.join(pairs.select(F.col("root").alias("node")).distinct(), "node", "left_semi")
    return (roots.where(F.col("root") != F.col("_last")).select("node")
            .union(chained.select("node")).isEmpty())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (two columns of one ordered type) that is not
    the smallest of its connected set; root is that smallest node.

    Each pass points all larger neighbours of a node to its smallest neighbour, then a node's
    smaller neighbours to the smallest of those. A pass keeps sets connected, never adds
    links, and shortens paths by a constant factor, so a chain of n nodes takes about log n
    passes. It runs until every set is a star. Links with a null end and loops are ignored.
    Every pass is checkpointed, so a lost executor costs at most one pass.
    """
    a, b = (F.col(name) for name in links.columns)
    pairs = (links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
             .distinct().checkpoint())
    while not _settled(pairs):
        both = pairs.union(pairs.select("root", "node"))
        nearest = both.groupBy("node").agg(F.min("root").alias("_min"))
        larger = (both.join(nearest, "node").where(F.col("root") > F.col("node"))
                  .select(F.col("root").alias("node"), F.least("node", "_min").alias("root"))
                  .distinct())
        smallest = larger.groupBy("node").agg(F.min("root").alias("_min"))
        pairs = (larger.join(smallest, "node").where(F.col("root") != F.col("_min"))
                 .select(F.col("root").alias("node"), F.col("_min").alias("root"))
                 .union(smallest).distinct().checkpoint())
    return pairs

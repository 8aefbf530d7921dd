"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node (``node``, ``component``) of edges (``a``, ``b``).

    Alternates two steps until nothing changes: every node's larger neighbours are linked to its smallest
    neighbour, then every node and its smaller neighbours are. That turns each component into a star around
    its smallest node in a number of rounds that grows with the logarithm of the component. A node with very
    many neighbours costs a partial minimum in each task and an uneven join, which adaptive execution
    splits. Each round is written to the shared checkpoint folder, so lost executors cost one round at most.
    Edges from a node to itself only list the node. Nodes are never null.
    """
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    alone = ordered.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    links, before = ordered.where("a > b"), None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("m"))
        larger = (both.where("b > a").join(least, F.col("a") == F.col("node"))
                  .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least.withColumnRenamed("a", "node"), F.col("a") == F.col("node"))
        links = (smaller.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
                 .union(least.select("a", F.col("m").alias("b"))).distinct().checkpoint())
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            found = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return found.union(links.select(F.col("b").alias("node"), F.col("b").alias("component"))).union(alone).groupBy(
                "node").agg(F.min("component").alias("component"))
        before = state

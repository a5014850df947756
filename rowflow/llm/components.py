"""Connected components of a graph whose links are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowflow.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every node of the links ``a, b``: rows of ``node, component``.

    Nodes that stand in no link to another one are absent. Each round ties the
    neighbours of every node to the smallest of them, first the larger ones and
    then the smaller ones, until only stars are left. That takes few rounds
    even for long chains. No node's neighbours are ever gathered in one place:
    the smallest is an aggregate that joins back, and Spark splits the
    partitions of nodes with many links.
    """

    def both_ways(edges: DataFrame) -> DataFrame:
        return edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")

    def only_stars(edges: DataFrame) -> bool:
        """Whether every node with a smaller neighbour has no other one."""
        nodes = both_ways(edges).groupBy("node").agg(F.min("other").alias("first"), F.count("*").alias("links"))
        return nodes.filter("first < node AND links > 1").count() == 0

    edges = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).filter("high != low").distinct()
    edges = stored(edges, "links")
    while not only_stars(edges):
        both = both_ways(edges)
        smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("first"))
        larger = both.filter("other > node").join(smallest, "node").select(F.col("other").alias("node"), F.col("first").alias("other")).distinct()
        smallest = larger.groupBy("node").agg(F.min("other").alias("first"))
        # The node itself is tied where its smallest neighbour stands, and the other neighbours in their rows.
        tied = F.when(F.col("other") == F.col("first"), F.col("node")).otherwise(F.col("other"))
        edges = stored(larger.join(smallest, "node").select(tied.alias("high"), F.col("first").alias("low")).distinct(), "links")
    return edges.toDF("node", "component").unionByName(edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())

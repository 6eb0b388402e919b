"""Connected components of an edge table, in rounds of joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.llm.common import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of ``edges`` (a, b): the smallest node it can reach.

    Each round links every node's larger neighbours, and then its smaller ones, to the smallest
    node it sees, until nothing changes; long chains shorten by a factor each round. A node's
    smallest neighbour is found by an aggregation, so a hub with very many edges is no burden to one
    task. Self-loops, repeated edges and edges with a null end are ignored.
    """
    edges = stage(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
                  .filter("a IS NOT NULL AND b IS NOT NULL AND a <> b").distinct(), "edges")
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        lowest = both.groupBy("node").agg(F.least(F.min("to"), "node").alias("low"))
        larger = both.join(lowest, "node").filter("to > node").select(F.col("to").alias("node"), F.col("low").alias("to"))
        # A node that is itself the smallest it sees keeps its link to nothing; the others link to their lowest.
        larger = larger.unionByName(lowest.filter("low < node").select("node", F.col("low").alias("to"))).distinct()
        lowest = larger.groupBy("node").agg(F.min("to").alias("low"))
        smaller = larger.join(lowest, "node").filter("to <> low").select(F.col("to").alias("node"), F.col("low").alias("to"))
        edges = stage(smaller.unionByName(lowest.select("node", F.col("low").alias("to"))).distinct(), "edges")
    roots = edges.select(F.col("to").alias("node")).distinct()
    return edges.withColumnRenamed("to", "component").unionByName(roots.withColumn("component", F.col("node")))

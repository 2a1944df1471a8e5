"""Connected components whose rounds grow with the logarithm of the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.session import stored


def component_labels(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; component: its smallest node.

    Each round hangs the larger neighbours of a node, then the smaller ones,
    under the smallest node among them, until every node hangs directly under
    its component's smallest. Nodes with many neighbours are reduced to a
    minimum before the shuffle, and the joins that follow split at run time.
    Loops, repeated edges and edges with a null end are harmless.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .where("a is not null and b is not null").distinct()
    links = stored(links, "components")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    before = None
    while True:
        both = links.where("a <> b").select(F.explode(F.array(
            F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("top"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("top").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("top"))
        smaller = larger.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("top").alias("b")), F.struct(F.col("b").alias("a"), F.col("top").alias("b"))))
            .alias("e")).select("e.*").where("a <> b").distinct()
        links = stored(smaller, "components")
        after = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    return nodes.join(links.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left") \
        .select("node", F.coalesce("component", "node").alias("component"))

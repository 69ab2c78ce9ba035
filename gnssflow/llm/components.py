"""Connected components of a graph of links, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gnssflow.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (a long, b long).

    Returns (node, component) for every node with a link.  Each round moves all larger
    neighbours of a node to its smallest one, then does the same among the smaller ones,
    which ends with a star around every component's smallest node after a number of
    rounds that grows with the logarithm of its length.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = stored(ordered.distinct(), "links"), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")) \
            .where("a <> b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        edges = edges.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))
        ).alias("e")).select("e.*").where("a <> b").distinct()
        edges = stored(edges, "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .union(edges.select("b", "b").distinct())

"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import written


def _to_smallest(edges: DataFrame, upwards: bool) -> DataFrame:
    """Tie neighbours of each node to the smallest among them and the node.

    ``upwards``: only neighbours above the node are tied anew; otherwise only
    those below it, and the node itself.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upwards else edges
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    tied = both.join(smallest, "a")
    if upwards:
        tied = tied.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        tied = tied.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(smallest.select("a", F.col("root").alias("b")))
    return tied.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected with) for each node of ``links`` (``a``, ``b``) that isn't a root.

    Alternates between tying the larger and the smaller neighbours of all nodes
    to their smallest one until nothing changes, which takes a number of steps
    that grows with the logarithm of the number of nodes.  No step gathers a component in one place.
    """
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    state = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    last = state(edges)
    while last[0]:
        edges = written(_to_smallest(_to_smallest(edges, True), False), "links")
        now = state(edges)
        if now == last:
            break
        last = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))

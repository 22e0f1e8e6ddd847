"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Per node of ``links`` (a, b) but the smallest of its component: ``node`` and that smallest node, ``root``.

    Nodes are numbers.  Each turn ties every node's larger neighbours to the
    smallest node near it, then its smaller ones likewise, until nothing
    changes; turns grow with the logarithm of the longest chain.  A hub's links
    are never gathered: its smallest neighbour is an aggregate, joined back.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links"
    )
    before = None
    while True:
        state = edges.select(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = edges.groupBy("node").agg(F.min("root").alias("low")).unionByName(
            edges.select(F.col("root").alias("node"), F.col("root").alias("low")).distinct()
        ).groupBy("node").agg(F.min("low").alias("low"))
        outer = both.join(lowest, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        nearest = outer.groupBy("node").agg(F.min("root").alias("low"))
        inner = outer.join(nearest, "node").where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = stored(inner.unionByName(nearest.select("node", F.col("low").alias("root"))).distinct(), "links")

"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import saved


def _stars(pairs: DataFrame) -> DataFrame:
    """Link each node's ``other`` ends to the smallest node seen from it."""
    least = saved(pairs.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root")))
    return pairs.join(least, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a`` and ``b``), where the
    component is its smallest node.

    Alternates large and small star steps: each links nodes to the smallest neighbour
    they know of, never making more links than there were, until nothing changes.  Rounds
    grow with the logarithm of the graph's diameter; links stay in Spark throughout.  Links
    with a null end or from a node to itself are ignored.
    """
    links = saved(links.filter("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct())
    seen = None
    while True:
        both = links.unionAll(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (_stars(both).filter("other > node and other != root")
                 .select(F.col("other").alias("node"), F.col("root").alias("other")).distinct())
        large = saved(large)
        starred = _stars(large)
        small = (starred.filter("other != root").select(F.col("other").alias("node"), F.col("root").alias("other"))
                 .unionAll(starred.select("node", F.col("root").alias("other"))).distinct())
        links = saved(small)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select("node", F.col("other").alias("component")).unionAll(
                links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
        seen = state

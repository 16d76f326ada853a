"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lowest(pairs: DataFrame) -> DataFrame:
    """For each node u, the smallest of u and its neighbours v."""
    return pairs.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("low"))


def _hang(pairs: DataFrame) -> DataFrame:
    """Connect each neighbour v of u, and u itself, to the smallest node around u."""
    low = _lowest(pairs)
    neighbours = pairs.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    own = low.select("u", F.col("low").alias("v"))
    return neighbours.union(own).where("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` but the roots, root being the smallest node it can reach.

    ``edges`` has two columns of one ordered type; loops and repeated edges do
    no harm, edges with a null are ignored. A node without an edge to another
    node is left out. Alternates two steps that keep components intact: nodes
    above u move to the lowest node around u, then those below. Both are one
    aggregate and one join, so no component is ever gathered in one place, and
    the number of rounds grows with the logarithm of the number of nodes.
    """
    a, b = edges.columns
    e = (
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), F.col(a).isNotNull() & F.col(b).isNotNull())
        .toDF("u", "v", "whole").where("whole and u <> v").select("u", "v").distinct().checkpoint()
    )
    seen = None
    while True:
        both = e.union(e.select("v", "u"))
        low = _lowest(both)
        above = (
            both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        )
        e = _hang(above.where("u <> v").distinct()).select(
            F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
        ).distinct().checkpoint()
        now = e.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            return e.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = now

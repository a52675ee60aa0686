"""Connected components of a graph too large for one machine.

Two steps alternate until the edges stop changing.  The first links every
larger neighbour of a node to the node's smallest neighbour, the second links
the node and its smaller neighbours to it; in the end each node hangs on the
smallest of its component.  A node's neighbours are only ever reduced to their
minimum and joined, never gathered, so a node may have any number of them.
Joins are merge joins, so no round gathers a table in the driver to broadcast it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.common import staged


def _link_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.filter("b > a").join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a > b")
    return moved.unionByName(least.select("a", F.col("low").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (two long columns ``a, b``).

    ``component`` is the smallest node reachable.  Loops, repeats and either
    direction are allowed; a node whose only edge is a loop is left out.
    """
    seen = None
    edges = staged(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a > b").distinct(), "links")
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        edges = staged(_link_smaller(_link_larger(edges)), "links")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)

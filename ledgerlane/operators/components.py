"""Connected components of a graph given as a DataFrame of edges.

The edges are rewritten by two alternating steps until they no longer change:
the *large star* hangs every larger neighbour of a node on the smallest node
it knows, the *small star* does the same for the smaller ones.  Both are one
combinable aggregation and one join, so a node with very many neighbours is
reduced before the shuffle, and the number of rounds grows with the logarithm
of the longest chain.  What remains is one edge from each node to the smallest
node of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlane.session import materialize


def _hang_on_smallest(pairs: DataFrame) -> DataFrame:
    """(u, v, m): every pair with the smallest node that ``u`` is paired with, or ``u`` itself."""
    smallest = pairs.groupBy("u").agg(F.min("v").alias("m"))
    return pairs.join(smallest, "u").select("u", "v", F.least("u", "m").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    hung = _hang_on_smallest(both).where(F.col("v") > F.col("u"))
    return hung.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    hung = _hang_on_smallest(edges)
    own = hung.select("u", F.col("m").alias("v"))
    others = hung.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return own.unionByName(others).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from every node that has an edge.

    ``edges`` has two columns of one orderable type, in any direction, with
    repeats and loops allowed; rows with a null end are ignored.  Nodes that
    only have a loop, or no edge, are not returned: they are their own
    component.
    """
    first, second = (F.col(c) for c in edges.columns)
    current = materialize(
        edges.where(first != second)
        .select(F.greatest(first, second).alias("u"), F.least(first, second).alias("v"))
        .distinct()
    )
    seen = None
    while True:
        state = current.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if state == seen:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        seen = state
        current = materialize(_small_star(_large_star(current)))

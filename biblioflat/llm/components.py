"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioflat.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge: columns node, component.

    `edges` has two bigint columns `a` and `b`; direction, repeated edges and loops do not
    matter, edges with a null end are ignored. An empty table gives an empty result.

    Each round first ties a node's larger neighbours to its smallest neighbour, then its smaller
    ones, which keeps connectivity and shrinks every component to a star around its smallest
    node. The number of rounds grows with the logarithm of the longest path. Minima are combined
    before the shuffle, and no node's neighbours are gathered in one row.
    """
    current = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .where("a > b").distinct(), "component-edges")
    before = _digest(current)
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        tied = (both.where("b > a").join(smallest, "a")
                .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        smallest = tied.groupBy("a").agg(F.min("b").alias("m"))
        tied = (tied.join(smallest, "a")
                .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                          F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
                .select("e.*").where("a > b").distinct())
        current = written(tied, "component-edges")
        now = _digest(current)
        if now == before:
            break
        before = now
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _digest(edges: DataFrame) -> tuple:
    """Number of edges and an order-free checksum of them."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.session import checkpoint_root


def _state(edges: DataFrame) -> tuple:
    """Number of edges and an order-free checksum, to see whether a round changed anything."""
    code = F.xxhash64("u", "v").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(code)).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest node next to it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them (edges run from large to small)."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(smallest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Every node of the edges with its component, named by the component's smallest node.

    Alternates large-star and small-star steps until the edges are stars around
    the smallest nodes.  The number of rounds grows with the logarithm of the
    component size, also for long chains, and no node's neighbours are ever
    gathered in one row.  Edges with a null end are ignored; an edge from a node
    to itself makes the node a component.
    """
    checkpoint_root(edges.sparkSession)
    known = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    pairs = known.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    alone = pairs.where("u = v").select("u", "v")
    stars = pairs.where("u > v")
    before = _state(stars)
    while before[0]:
        stars = _small_star(_large_star(stars)).checkpoint()
        after = _state(stars)
        if after == before:
            break
        before = after
    roots = stars.select(F.col("v").alias("u"), "v")
    nodes = stars.unionByName(roots).unionByName(alone).groupBy("u").agg(F.min("v").alias("component"))
    return nodes.withColumnRenamed("u", "node")

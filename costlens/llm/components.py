"""Connected components of a large undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` for every node of ``edges`` (``src``, ``dst``).

    A component is named by its smallest node. Alternating star steps link
    each node's larger neighbours, then its smaller ones, to the smallest node
    it can see, until every component is one star around its smallest node;
    the number of steps grows with the logarithm of the component's size. The
    edge table is written after each step, and only a count and a checksum
    return to the driver. Self-links, repeated edges and nulls are ignored; an
    empty edge table gives an empty result.
    """
    ordered = edges.filter("src != dst").select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    current, before = stored(ordered.distinct(), "edges"), None
    while (state := current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()) != before:
        before = state
        current = stored(_small_star(_large_star(current)), "edges")
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        current.select("v", "v").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = edges.union(edges.select("v", "u"))
    smallest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return both.filter("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("low"))
    moved = edges.join(smallest, "u").filter("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(smallest.select("u", F.col("low").alias("v"))).distinct()

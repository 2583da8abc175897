"""Distributed connected components, using the alternating large-star and small-star algorithm
of Kiveris et al., "Connected components in MapReduce and beyond" (2014).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.operators.relational import join_aggregate
from storepulse.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component, given edges `a` and `b`.

    Root nodes are omitted from the result. Every step is an aggregation and a join, so the
    neighbours of a high-degree node are never collected in a single task.
    """
    oriented_edges = _orient_edges(edges)
    while not _is_star_forest(oriented_edges):
        oriented_edges = _orient_edges(_small_star(_large_star(oriented_edges)))
    return oriented_edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges so that `a` > `b`, dropping duplicates and self-loops."""
    endpoints = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    return materialize(
        edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()
    )


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("a").alias(join_key)).agg(F.min("b").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined = join_aggregate(edges, _min_neighbours(edges, "b"), ["b"], "left")
    return joined.select("a", F.coalesce("lowest", "b").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_min_neighbours(edges, "a"), "a")
    return joined.select(
        F.explode(F.array("a", "b")).alias("a"), F.col("lowest").alias("b")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.select(F.posexplode(F.array("b", "a")).alias("points", "node"))
    has_extra_edges = (F.col("points") > 0) & (F.col("edges") > 1)
    degrees = endpoints.groupBy("node").agg(
        F.sum("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.filter(has_extra_edges).isEmpty()

"""Connected components of a large graph, by joins over written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for each node of an edge.

    ``edges`` has two long columns ``a`` and ``b``; an edge from a node to itself is ignored.
    Each turn links every node's larger neighbours with the smallest one, then its smaller
    neighbours likewise, until the graph is a set of stars; long chains shrink by about half
    in each turn. Minima are combined before rows are dealt out and joined back from a table
    of their own, so that a node with many neighbours doesn't end in one task. Each step is
    written to the shared folder, which keeps plans short and outlives executors.
    """
    edges = materialize(_downward(edges), edges.sparkSession, "edges")
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least, joined = _with_least(both)
        edges = _stored(joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least, joined = _with_least(edges)
        own = least.select("a", F.col("least").alias("b"))
        edges = _stored(joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(own))
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node to the smaller."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def _stored(edges: DataFrame) -> DataFrame:
    return materialize(_downward(edges), edges.sparkSession, "edges")


def _with_least(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The smallest of each node ``a`` and its neighbours, and the edges with that column."""
    least = edges.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("least"))
    least = materialize(least, edges.sparkSession, "least")
    return least, edges.join(least, "a")


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

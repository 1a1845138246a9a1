"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``edges`` (``a``, ``b``); the component is its smallest node.

    Alternates two star-shaped rewrites until nothing changes: every node
    first links its larger neighbours, then its smaller ones, to the smallest
    node it knows.  Edges never multiply and the rounds needed grow with the
    logarithm of the number of nodes.  The minimum of each node is found by a
    map-side aggregation and joined back, so a node with very many links is
    not gathered in one place.  Each round is checkpointed.
    """
    checkpoint_root(edges.sparkSession)
    edges = _directed(edges.select("a", "b")).checkpoint()
    total = None
    while True:
        # Larger neighbours of each node move to the smallest node near it.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = _directed(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        # Each node and its smaller neighbours move to the smallest of them.
        low = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = edges.join(low, "a")
        edges = _directed(
            moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(low.select("a", F.col("m").alias("b")))
        ).checkpoint()
        # Stars are stable: the sum over (node, centre) pairs stops changing.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == total:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        total = now


def _directed(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node, without loops."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

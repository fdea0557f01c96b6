"""Connected components of graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salarium.llm.storage import settle


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Connect the larger (or smaller) neighbours of each node, and itself, to its least neighbour."""
    ends = edges if not larger else edges.union(edges.select(F.col("b"), F.col("a")))
    # In ``ends`` each row is (node, neighbour); edges keep a > b.
    least = ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = ends.join(least, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = (moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", F.col("least").alias("b"))))
    return moved.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """For each node of ``edges`` (columns ``a`` and ``b``) its component's least node, as ``a`` and ``b``.

    Nodes that are the least of their component are left out.  Neighbourhoods
    are turned into stars, alternately around larger and smaller neighbours,
    until nothing changes; the rounds grow with the logarithm of the longest
    path.  Each round is written, and only a count and a checksum are collected.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        edges = settle(_star(_star(edges, larger=True), larger=False), "components")
        state = edges.agg(F.count("a"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            return edges
        before = state

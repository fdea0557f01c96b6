"""Best paths and expectations on weighted graphs that live in edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salarium.sources.tables import shared_dir


def transition_shares(edges: DataFrame, src: str, dst: str, weight: str) -> DataFrame:
    """One row per pair of nodes with ``share``: its part of the weight that leaves ``src``."""
    pairs = edges.groupBy(src, dst).agg(F.sum(F.col(weight).cast("double")).alias("_w"))
    total = edges.groupBy(F.col(src).alias("_src")).agg(F.sum(F.col(weight).cast("double")).alias("_total"))
    return pairs.join(total, F.col(src) == F.col("_src")).select(src, dst, (F.col("_w") / F.col("_total")).alias("share"))


def likeliest_paths(edges: DataFrame, src: str, dst: str, share: str, moves_at_once: int = 4) -> DataFrame:
    """For each pair of different nodes of which one can be reached from the other: the path with the greatest product of shares.

    Returns ``src``, ``dst``, ``likelihood`` and ``path``, the nodes from
    ``src`` to ``dst``.  Shares lie between 0 and 1, so a detour through a
    circle never pays.  Each pass lengthens the best paths by up to
    ``moves_at_once`` edges and keeps the best for each pair before the next
    edge is tried, so the work grows with pairs times edges of a node.  Passes
    end when no path improves; every one is checkpointed.
    """
    shared_dir(edges.sparkSession)
    edges = edges.select(F.col(src).alias("_src"), F.col(dst).alias("_dst"), F.col(share).alias("_share")).checkpoint()
    steps = edges.select("_src", F.col("_dst").alias("_next"), F.col("_share"))

    def better(paths: DataFrame) -> DataFrame:
        best = F.max(F.struct("_rank", "_path")).alias("_best")
        return (paths.withColumn("_rank", F.struct("_likelihood", -F.size("_path")))  # of equals, the shorter
                .groupBy("_from", "_to").agg(best)
                .select("_from", "_to", F.col("_best._rank._likelihood").alias("_likelihood"), F.col("_best._path").alias("_path")))

    paths = edges.select(F.col("_src").alias("_from"), F.col("_dst").alias("_to"), F.col("_share").alias("_likelihood"),
                         F.array("_src", "_dst").alias("_path")).where("_from != _to")
    state = None
    while True:
        for _ in range(moves_at_once):
            longer = (paths.join(steps, F.col("_to") == F.col("_src")).where("_next != _from")
                      .select("_from", F.col("_next").alias("_to"), (F.col("_likelihood") * F.col("_share")).alias("_likelihood"),
                              F.concat("_path", F.array("_next")).alias("_path")))
            paths = better(paths.union(longer))
        paths = paths.checkpoint()
        now = paths.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("_from", "_to", "_likelihood"))).first()
        if now == state:
            return paths.select(F.col("_from").alias(src), F.col("_to").alias(dst), F.col("_likelihood").alias("likelihood"), F.col("_path").alias("path"))
        state = now


def expected_values(nodes: DataFrame, edges: DataFrame, node: str, value: str, src: str, dst: str, share: str, moves: int) -> DataFrame:
    """The expected ``value`` after 0 to ``moves`` random moves from each node, one row per node and number of ``moves``.

    A node without edges is never left.  The result is NULL where a node that
    may be reached has a NULL value.
    """
    steps = edges.select(F.col(src).alias("_src"), F.col(dst).alias("_dst"), F.col(share).alias("_share"))
    values = [f"_{i}" for i in range(moves + 1)]
    table = nodes.select(F.col(node).alias("_node"), F.col(value).cast("double").alias("_0"))
    for before, now in zip(values, values[1:]):
        known = F.count_if(F.col(before).isNull()) == 0
        ahead = (steps.join(table.select("_node", before), F.col("_dst") == F.col("_node"))
                 .groupBy("_src").agg(F.when(known, F.sum(F.col("_share") * F.col(before))).alias(now), F.lit(True).alias("_leaves")))
        table = (table.join(ahead, F.col("_node") == F.col("_src"), "left")
                 .withColumn(now, F.when(F.col("_leaves"), F.col(now)).otherwise(F.col(before))).drop("_src", "_leaves"))
    return table.select(F.col("_node").alias(node), F.posexplode(F.array(*values)).alias("moves", value))

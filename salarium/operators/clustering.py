"""Multi-start k-means as Spark aggregations.

All starts advance together: every Lloyd iteration is one aggregation over
the (weighted) rows, in which each row is scored against every start's
centres and contributes to its nearest centre's sums.  Only the centres
(starts x k x dimensions numbers) travel to the driver between iterations,
so the cost per iteration is one pass over the data whatever the number of
starts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel


def _argmin(dists: list[Column]) -> tuple[Column, Column]:
    """Index of the smallest distance (ties to the lower index) and the distance."""
    dmin = F.least(*dists) if len(dists) > 1 else dists[0]
    best = F.lit(len(dists) - 1)
    for i in range(len(dists) - 2, -1, -1):
        best = F.when(dists[i] == dmin, F.lit(i)).otherwise(best)
    return best, dmin


def assign_nearest(cols: Sequence[str], centers: list[list[float]]) -> Column:
    """Index of the nearest centre (ties to the lower index), as a column expression."""
    dists = [reduce(lambda a, b: a + b,
                    [(F.col(c) - F.lit(float(cen[j]))) * (F.col(c) - F.lit(float(cen[j])))
                     for j, c in enumerate(cols)])
             for cen in centers]
    return _argmin(dists)[0]


def _sql_double(v: float) -> str:
    return f"{float(v)!r}D"


def _with_start_distances(rows: DataFrame, cols: Sequence[str], centers: dict[int, list[list[float]]],
                          k: int) -> DataFrame:
    """Add each row's squared distances ``_d0.._d{k-1}`` to the centres of its start ``_s``.

    The centres travel as one constant array (starts x k x dimensions
    numbers) written as SQL text, looked up once per row, so building the
    plan costs a handful of calls whatever the number of starts.
    """
    size = max(centers) + 1
    empty = [[0.0] * len(cols)] * k
    table = "array(" + ", ".join(
        "array(" + ", ".join("array(" + ", ".join(_sql_double(v) for v in cen) + ")"
                             for cen in centers.get(s, empty)[:k]) + ")"
        for s in range(size)) + ")"
    with_centres = rows.withColumn("_cen", F.expr(f"element_at({table}, _s + 1)"))
    dists = [F.expr(" + ".join(f"pow(`{c}` - _cen[{j}][{i}], 2)" for i, c in enumerate(cols))).alias(f"_d{j}")
             for j in range(k)]
    return with_centres.select(*rows.columns, *dists)


def _uniform(seed_col: Column, cols: Sequence[str], salt: int) -> Column:
    """A repeatable uniform draw in (0, 1) per row and start, from a hash of its values."""
    h = F.xxhash64(seed_col, F.lit(salt), *[F.col(c) for c in cols])
    return (F.pmod(h, F.lit(1 << 52)).cast("double") + F.lit(0.5)) / F.lit(float(1 << 52))


def _init_centers(data: DataFrame, cols: list[str], wcol: str, k: int, seeds: list[int]) -> list[list[list[float]]]:
    """k-means++ starts, one per seed, chosen together in k passes over the data.

    The first centre of a start is drawn with probability proportional to
    the row weight, each next one proportional to weight times the squared
    distance to the chosen centres (weighted reservoir keys ``log(u) / p``).
    """
    starts = F.explode(F.array(*[F.lit(i) for i in range(len(seeds))])).alias("_s")
    seed_of = F.element_at(F.array(*[F.lit(s) for s in seeds]), F.col("_s") + F.lit(1))
    rows = data.select(*cols, wcol, starts, seed_of.alias("_seed"))
    seed_of = F.col("_seed")
    centers: list[list[list[float]]] = [[] for _ in seeds]
    for step in range(k):
        scored = rows
        prob = F.col(wcol)
        if step:
            scored = _with_start_distances(rows, cols, dict(enumerate(centers)), step)
            prob = prob * _argmin([F.col(f"_d{j}") for j in range(step)])[1]
        key = F.log(_uniform(seed_of, cols, step)) / prob
        picked = (scored.where(prob > 0)
                  .groupBy("_s").agg(F.max_by(F.struct(*cols), key).alias("_p"))
                  .collect())
        chosen = {r["_s"]: [float(r["_p"][c]) for c in cols] for r in picked}
        for s in range(len(seeds)):
            # A start whose rows all coincide with its centres repeats its last centre.
            centers[s].append(chosen.get(s, centers[s][-1] if centers[s] else [0.0] * len(cols)))
    return centers


def kmeans(df: DataFrame, cols: Sequence[str], k: int = 3, seeds: Sequence[int] = tuple(range(42, 52)),
           max_iter: int = 300, weight: str | None = None, order_by: str | None = None,
           name: str = "Cluster", tol: float = 1e-4) -> tuple[DataFrame, list[list[float]]]:
    """Assign each row of ``df`` to one of ``k`` clusters on the numeric ``cols``.

    Runs one k-means++ start per seed, all starts advancing together, each
    for at most ``max_iter`` Lloyd iterations or until the squared centre
    shift falls below ``tol`` times the mean feature variance (the usual
    k-means stopping rule), and keeps the start with the
    lowest weighted within-cluster sum of squares.  The winner is iterated
    to a fixed point, so every row sits in the cluster whose mean is
    nearest.  Clusters are renumbered by ascending centre of ``order_by``
    (default the first column).  Returns the rows with ``name`` and the
    final centres.
    """
    cols = list(cols)
    seeds = list(seeds)
    order_by = order_by or cols[0]
    data = df if weight else df.withColumn("_w", F.lit(1.0))
    wcol = weight or "_w"
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    data = data.repartition(parts).persist(StorageLevel.MEMORY_AND_DISK)
    moments = data.agg(*[(F.sum(F.col(wcol) * F.col(c) * F.col(c)) / F.sum(wcol)
                            - F.pow(F.sum(F.col(wcol) * F.col(c)) / F.sum(wcol), 2)).alias(c) for c in cols]).first()
    try:
        limit = tol * sum(max(0.0, float(moments[c] or 0.0)) for c in cols) / len(cols)
        centers = _init_centers(data, cols, wcol, k, seeds)
        active = list(range(len(seeds)))
        costs = [math.inf] * len(seeds)
        for it in range(max_iter):
            starts = F.explode(F.array(*[F.lit(s) for s in active])).alias("_s")
            rows = _with_start_distances(data.select(*cols, wcol, starts), cols,
                                         {s: centers[s] for s in active}, k)
            cluster, dmin = _argmin([F.col(f"_d{j}") for j in range(k)])
            sums = (rows.groupBy("_s", cluster.alias("_c"))
                    .agg(F.sum(wcol).alias("_w"), F.sum(F.col(wcol) * dmin).alias("_cost"),
                         *[F.sum(F.col(wcol) * F.col(c)).alias(c) for c in cols])
                    .collect())
            new = {s: [list(c) for c in centers[s]] for s in active}
            cost = {s: 0.0 for s in active}
            for r in sums:
                if r["_w"] > 0:
                    new[r["_s"]][r["_c"]] = [r[c] / r["_w"] for c in cols]
                cost[r["_s"]] += r["_cost"]
            still = []
            for s in active:
                costs[s] = cost[s]
                shift = sum((a - b) ** 2 for p, q in zip(centers[s], new[s]) for a, b in zip(p, q))
                centers[s] = new[s]
                if shift > limit:
                    still.append(s)
            active = still
            if not active:
                break
        best = min(range(len(seeds)), key=lambda s: (costs[s], s))
        # Converge the winner exactly: iterate until the assignment repeats,
        # detected by a per-cluster checksum of member rows computed in the
        # same pass as the means.  The centres are then the means of the
        # clusters and every row is nearest to its own cluster's mean.
        final = centers[best]
        signature = None
        for _ in range(max_iter):
            one = F.explode(F.array(F.lit(0))).alias("_s")
            near = _argmin([F.col(f"_d{j}") for j in range(k)])[0]
            rows = (_with_start_distances(data.select(*cols, wcol, one), cols, {0: final}, k)
                    .groupBy(near.alias("_c"))
                    .agg(*[(F.sum(F.col(c) * F.col(wcol)) / F.sum(wcol)).alias(c) for c in cols],
                         F.sum(F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(1000003)) + F.lit(1))
                         .alias("_sig"), F.count(F.lit(1)).alias("_n"))
                    .collect())
            sig = sorted((r["_c"], r["_sig"], r["_n"]) for r in rows)
            if sig == signature:
                break
            signature = sig
            means = {r["_c"]: [float(r[c]) for c in cols] for r in rows}
            final = [means.get(i, final[i]) for i in range(len(final))]
    finally:
        data.unpersist()
    j = cols.index(order_by)
    order = sorted(range(len(final)), key=lambda i: (final[i][j], i))
    final = [final[i] for i in order]
    out = (df if weight else df.withColumn("_w", F.lit(1.0))).withColumn(name, assign_nearest(cols, final))
    return (out if weight else out.drop("_w")), final

"""Distribution statistics, regression and correlation, all as Spark aggregates.

The exact order statistics work on value frequencies: rows collapse to one
``(group, value, frequency)`` row per distinct value with a map-side partial
aggregate, so a hot group costs its number of distinct values, not its rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salarium.operators.sets import append_periods

_SQRT_2PI = math.sqrt(2.0 * math.pi)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    if not keys:
        return left.crossJoin(F.broadcast(right))
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    return left.join(r, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def value_frequencies(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``(keys, _v, _f)``: the frequency of each non-NULL value per group."""
    return (df.where(F.col(value).isNotNull())
            .groupBy(*keys, F.col(value).alias("_v"))
            .agg(F.count(F.lit(1)).alias("_f")))


def hazen_quantiles(freq: DataFrame, keys: Sequence[str], probs: dict[str, float],
                    bucket_width: float = 1024.0) -> DataFrame:
    """Exact Hazen quantiles per group from value frequencies ``(keys, _v, _f)``.

    The p-quantile sits at the 1-based rank r = clamp(n*p + 0.5, 1, n); the
    value at integer rank k is the smallest value whose cumulative count
    reaches k, and the result interpolates between ranks floor(r) and
    ceil(r).  Selection runs in two levels so that no task holds a whole
    group: values are first counted per bucket of ``bucket_width``
    (cumulated over the small bucket table), then only the buckets that
    contain a wanted rank are ranked value by value, each bucket on its own.
    For integer data a bucket holds at most ``bucket_width`` distinct values.

    Returns ``keys`` plus one double column per name in ``probs``.
    """
    if not keys:
        return hazen_quantiles(freq.withColumn("_g", F.lit(0)), ["_g"], probs, bucket_width).drop("_g")
    keys = list(keys)
    width = float(bucket_width)
    bucketed = freq.withColumn("_b", F.floor(F.col("_v") / F.lit(width)))
    part = keys
    buckets = bucketed.groupBy(*keys, "_b").agg(F.sum("_f").alias("_bn"))
    run = Window.partitionBy(*part).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = (buckets.withColumn("_bc", F.sum("_bn").over(run))
               .withColumn("_n", F.sum("_bn").over(Window.partitionBy(*part))))
    n = F.col("_n").cast("double")
    wanted = F.array(*[F.struct(F.lit(name).alias("q"), F.greatest(F.lit(1.0), F.least(n, n * F.lit(p) + F.lit(0.5)))
                                .alias("r")) for name, p in probs.items()])
    # The last bucket of each group carries the group's total: one row per group.
    totals = buckets.where(F.col("_bc") == F.col("_n")).select(*keys, "_n")
    targets = (totals.select(*keys, F.explode(wanted).alias("_t"))
               .select(*keys, F.col("_t.q").alias("_q"), F.col("_t.r").alias("_r"))
               .select("*", F.explode(F.array(F.floor("_r"), F.ceil("_r"))).alias("_k")))
    located = (_null_safe_join(targets, buckets.select(*keys, "_b", "_bc", "_bn"), keys)
               .where((F.col("_bc") - F.col("_bn") < F.col("_k")) & (F.col("_k") <= F.col("_bc")))
               .select(*keys, "_q", "_r", "_k", "_b", (F.col("_bc") - F.col("_bn")).alias("_before")))
    wanted_buckets = located.select(*[F.col(k).alias(f"_w_{k}") for k in keys + ["_b"]])
    match = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_w_{k}")) for k in keys + ["_b"]])
    inside = bucketed.join(wanted_buckets, match, "left_semi")
    within = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = inside.withColumn("_rc", F.sum("_f").over(within))
    hits = (_null_safe_join(ranked, located, keys + ["_b"])
            .where(F.col("_before") + F.col("_rc") >= F.col("_k")))
    cols = []
    for name in probs:
        this = F.col("_q") == F.lit(name)
        lo = F.min(F.when(this & (F.col("_k") == F.floor("_r")), F.col("_v"))).cast("double")
        hi = F.min(F.when(this & (F.col("_k") == F.ceil("_r")), F.col("_v"))).cast("double")
        frac = F.max(F.when(this, F.col("_r") - F.floor("_r")))
        cols.append((lo + frac * (hi - lo)).alias(name))
    return hits.groupBy(*keys).agg(*cols)


def box_summary(df: DataFrame, keys: Sequence[str], value: str, bucket_width: float = 1024.0) -> DataFrame:
    """Count, extremes, Hazen quartiles, 1.5-IQR whiskers, outlier count and mean per group.

    Columns: keys, N, Min, Q1, Median, Q3, Max, LowerWhisker, UpperWhisker,
    Outliers, Mean.  Whiskers are the most extreme values within 1.5 IQR of
    the box; outliers are the rows beyond them.
    """
    keys = list(keys)
    freq = value_frequencies(df, keys, value)
    quart = hazen_quantiles(freq, keys, {"Q1": 0.25, "Median": 0.5, "Q3": 0.75}, bucket_width)
    reach = F.lit(1.5) * (F.col("Q3") - F.col("Q1"))
    fenced = (_null_safe_join(freq, quart, keys)
              .withColumns({"_lf": F.col("Q1") - reach, "_uf": F.col("Q3") + reach}))
    v, f = F.col("_v"), F.col("_f")
    return fenced.groupBy(*keys).agg(
        F.sum(f).alias("N"),
        F.min(v).cast("double").alias("Min"),
        *[F.max(q).alias(q) for q in ("Q1", "Median", "Q3")],
        F.max(v).cast("double").alias("Max"),
        F.min(F.when(v >= F.col("_lf"), v)).cast("double").alias("LowerWhisker"),
        F.max(F.when(v <= F.col("_uf"), v)).cast("double").alias("UpperWhisker"),
        F.sum(F.when((v < F.col("_lf")) | (v > F.col("_uf")), f).otherwise(F.lit(0))).cast("long").alias("Outliers"),
        (F.sum(f * v) / F.sum(f)).cast("double").alias("Mean"))


def histogram(df: DataFrame, value: str, bin_size: float = 10000, keys: Sequence[str] = ()) -> DataFrame:
    """Fixed-width bins starting at each group's minimum, closed on the left.

    Columns: keys, BinStart, BinEnd, Count, Density (= Count / (n * width)).
    Only non-empty bins appear; the maximum always falls in one.
    """
    keys = list(keys)
    freq = value_frequencies(df, keys, value)
    stats = freq.groupBy(*keys).agg(F.min("_v").alias("_m"), F.sum("_f").alias("_nn"))
    joined = _null_safe_join(freq, stats, keys)
    widened = F.lit(0).cast("long") + F.col("_v")  # the difference of two INT values may not be one
    k = F.floor((widened - F.col("_m")) / F.lit(bin_size))
    binned = (joined.groupBy(*keys, k.alias("_k"))
              .agg(F.sum("_f").alias("Count"), F.max("_m").alias("_m"), F.max("_nn").alias("_nn")))
    start = (F.col("_m") + F.col("_k") * F.lit(bin_size))
    return binned.select(
        *keys,
        start.cast("long").alias("BinStart"),
        (start + F.lit(bin_size)).cast("long").alias("BinEnd"),
        F.col("Count").cast("long").alias("Count"),
        (F.col("Count") / (F.col("_nn") * F.lit(float(bin_size)))).alias("Density"))


def _kde_sum(freq_with_grid: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum Gaussian kernel contributions per grid point (``_g``, ``_h`` set per row)."""
    z = (F.col("_g") - F.col("_v")) / F.col("_h")
    contrib = F.col("_f") * F.exp(-(z * z) / F.lit(2.0))
    return freq_with_grid.groupBy(*keys, "Point").agg(
        F.max("_g").alias("_g"),
        F.sum(contrib).alias("_s"),
        F.max("_h").alias("_h"),
        F.max("_n").alias("_n"))


def _spread(freq: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows, sample deviation and extremes per group: ``_n``, ``_s``, ``_a``, ``_b``."""
    v, n = F.col("_v").cast("double"), F.sum("_f")
    variance = (F.sum(F.col("_f") * v * v) - F.pow(F.sum(F.col("_f") * v), 2) / n) / F.nullif(n - 1, F.lit(0))
    return freq.groupBy(*keys).agg(n.alias("_n"), F.sqrt(F.greatest(variance, F.lit(0.0))).alias("_s"),
                                   F.min(v).alias("_a"), F.max(v).alias("_b"))


def kde(df: DataFrame, value: str, points: int = 500, out_name: str | None = None) -> DataFrame:
    """Gaussian kernel density of ``value`` on a grid of ``points`` points.

    Bandwidth h = s * n^(-1/5) (Scott); grid a + i*(b-a)/points for
    i = 0..points-1, stopping short of the maximum.  Each distinct value
    emits one row per grid point (a fixed fan-out, no join), and a partial
    aggregate folds them per task.  Fewer than two distinct values: no rows.
    """
    out_name = out_name or value
    freq = value_frequencies(df, [], value)
    stats = _spread(freq, []).where(F.col("_a") < F.col("_b")).withColumn(
        "_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    grid = (freq.crossJoin(F.broadcast(stats))
            .withColumn("Point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
            .withColumn("_g", F.col("_a") + F.col("Point") * (F.col("_b") - F.col("_a")) / F.lit(float(points))))
    summed = _kde_sum(grid, [])
    return summed.select(
        F.col("Point").cast("int").alias("Point"),
        F.col("_g").alias(out_name),
        (F.col("_s") / (F.col("_n") * F.col("_h") * F.lit(_SQRT_2PI))).alias("Density"))


def grouped_kde(df: DataFrame, keys: Sequence[str], value: str, points: int = 100,
                out_name: str | None = None, bucket_width: float = 1024.0) -> DataFrame:
    """Kernel density per group, each with its own bandwidth and range.

    h = 1.059 * min(s, IQR/1.349) * n^(-1/5), raised to (max-min)/100 when
    smaller; the inclusive grid runs from min-2h to max+2h.  IQR uses the
    Hazen quartiles of :func:`box_summary`.  Groups with fewer than two
    distinct values give no rows.  The statistics, one row per group, are
    broadcast, so ``keys`` must take few values, as those of a chart do.
    """
    keys = list(keys)
    out_name = out_name or value
    freq = value_frequencies(df, keys, value)
    quart = hazen_quantiles(freq, keys, {"_q1": 0.25, "_q3": 0.75}, bucket_width)
    stats = _null_safe_join(_spread(freq, keys), quart, keys).where(F.col("_a") < F.col("_b"))
    h = (F.lit(1.059) * F.least(F.col("_s"), (F.col("_q3") - F.col("_q1")) / F.lit(1.349))
         * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    stats = stats.withColumn("_h", F.greatest(h, (F.col("_b") - F.col("_a")) / F.lit(100.0)))
    stats = (stats.withColumn("_lo", F.col("_a") - F.lit(2.0) * F.col("_h"))
             .withColumn("_hi", F.col("_b") + F.lit(2.0) * F.col("_h")))
    grid = (_null_safe_join(freq, F.broadcast(stats.select(*keys, "_n", "_h", "_lo", "_hi")), keys)
            .withColumn("Point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
            .withColumn("_g", F.col("_lo") + F.col("Point") * (F.col("_hi") - F.col("_lo")) / F.lit(float(points - 1))))
    summed = _kde_sum(grid, keys)
    return summed.select(
        *keys,
        F.col("Point").cast("int").alias("Point"),
        F.col("_g").alias(out_name),
        (F.col("_s") / (F.col("_n") * F.col("_h") * F.lit(_SQRT_2PI))).alias("Density"))


def ols_fit(df: DataFrame, x: str, y: str, keys: Sequence[str] = ()) -> DataFrame:
    """Least-squares ``y = Intercept + Slope * x`` per group over rows with both set.

    Columns: keys, Slope, Intercept, R2, N.  Slope, Intercept and R2 are NULL
    when x is constant.
    """
    return df.groupBy(*keys).agg(
        F.regr_slope(F.col(y), F.col(x)).alias("Slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("Intercept"),
        F.regr_r2(F.col(y), F.col(x)).alias("R2"),
        F.regr_count(F.col(y), F.col(x)).cast("long").alias("N"))


def ols_trend(df: DataFrame, x: str, y: str, fitted: str = "Fitted") -> DataFrame:
    """One row per distinct non-NULL x (with y set): the fitted value and the fit."""
    used = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    fit = ols_fit(used, x, y)
    xs = used.select(x).distinct()
    return (xs.crossJoin(F.broadcast(fit))
            .withColumn(fitted, F.col("Intercept") + F.col("Slope") * F.col(x))
            .select(x, fitted, "Slope", "Intercept", "R2", "N"))


def moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: mean ``_m0``, ``_m1``, ... and population deviation ``_s0``, ``_s1``, ... of the columns."""
    return df.agg(*[a for i, c in enumerate(cols) for a in (F.avg(F.col(c)).alias(f"_m{i}"), F.stddev_pop(F.col(c)).alias(f"_s{i}"))])


def standardize(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Add z-score columns ``{source: target}`` using the population deviation.

    Means and deviations are one global aggregate row, broadcast to every
    task; a constant column maps to 0.
    """
    out = df.crossJoin(F.broadcast(moments(df, list(cols))))
    for i, (c, z) in enumerate(cols.items()):
        s = F.col(f"_s{i}")
        out = out.withColumn(z, F.when(s > 0, (F.col(c) - F.col(f"_m{i}")) / s).otherwise(F.lit(0.0)))
    return out.drop(*[f"_m{i}" for i in range(len(cols))], *[f"_s{i}" for i in range(len(cols))])


def pearson(a: Column, b: Column) -> Column:
    """Pearson correlation aggregate; NULL (not an error) when either side is constant."""
    return F.try_divide(F.regr_sxy(a, b), F.sqrt(F.regr_sxx(a, b) * F.regr_syy(a, b)))


def correlation_matrix(df: DataFrame, cols: Sequence[str], digits: int | None = 2,
                       complete: bool = True) -> DataFrame:
    """Long Pearson matrix ``(Var1, Var2, value)`` over all ordered pairs.

    With ``complete`` only rows where every column is set take part.  One
    aggregate computes every pair; rounding is half to even.
    """
    from salarium.functions.formatting import round_half_even
    cols = list(cols)
    aggs, names = [], {}
    if complete:
        # Every pair sees the same rows, so one variance per column and one
        # covariance per pair suffice.
        df = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
        x = {c: F.col(c).cast("double") for c in cols}
        for i, a in enumerate(cols):
            aggs.append(F.var_pop(x[a]).alias(f"_v{i}"))
        for i, a in enumerate(cols):
            for j, b in enumerate(cols):
                if j <= i:
                    continue
                aggs.append(F.covar_pop(x[a], x[b]).alias(f"_k{i}_{j}"))
        for i in range(len(cols)):
            for j in range(i, len(cols)):
                num = F.col(f"_v{i}") if i == j else F.col(f"_k{i}_{j}")
                names[(i, j)] = F.try_divide(num, F.sqrt(F.col(f"_v{i}") * F.col(f"_v{j}")))
    else:
        for i, a in enumerate(cols):
            for j, b in enumerate(cols):
                if j < i:
                    continue
                aggs.append(pearson(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"_c{i}_{j}"))
                names[(i, j)] = F.col(f"_c{i}_{j}")
    row = df.agg(*aggs)
    cells = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            v = names[(min(i, j), max(i, j))]
            if digits is not None:
                v = round_half_even(v, digits)
            cells.append(F.struct(F.lit(a).alias("Var1"), F.lit(b).alias("Var2"), v.alias("value")))
    return row.select(F.explode(F.array(*cells)).alias("_c")).select("_c.*")


def pair_counts(df: DataFrame, cols: Sequence[str], weight: str | None = None) -> DataFrame:
    """Joint counts ``(Var1, Var2, X, Y, Count)`` of every ordered pair of numeric columns.

    Rows first collapse to distinct tuples with a count, then every tuple
    emits its ordered pairs (a fixed fan-out).
    """
    cols = list(cols)
    measure = F.count(F.lit(1)) if weight is None else F.sum(weight)
    tuples = df.groupBy(*cols).agg(measure.alias("_w"))
    cells = [F.struct(F.lit(a).alias("Var1"), F.lit(b).alias("Var2"),
                      F.col(a).cast("double").alias("X"), F.col(b).cast("double").alias("Y"))
             for a in cols for b in cols]
    pairs = (tuples.select(F.explode(F.array(*cells)).alias("_p"), "_w")
             .select("_p.*", "_w")
             .where(F.col("X").isNotNull() & F.col("Y").isNotNull()))
    return pairs.groupBy("Var1", "Var2", "X", "Y").agg(F.sum("_w").cast("long").alias("Count"))


def pair_profile(df: DataFrame, cols: Sequence[str], weight: str | None = None) -> DataFrame:
    """Joint counts and Pearson correlation for every ordered pair of numeric columns.

    Columns: Var1, Var2, X, Y, Count, Correlation.  NULLs drop out pair by
    pair; a column paired with itself gives its marginal counts.  With
    ``weight`` each input row stands for that many rows.  Correlations come
    from the joint counts in two passes (means, then centred sums), NULL when
    a side is constant.
    """
    joint = pair_counts(df, cols, weight)
    means = joint.groupBy("Var1", "Var2").agg(
        (F.sum(F.col("Count") * F.col("X")) / F.sum("Count")).alias("_mx"),
        (F.sum(F.col("Count") * F.col("Y")) / F.sum("Count")).alias("_my"))
    centred = joint.join(F.broadcast(means), ["Var1", "Var2"])
    dx, dy = F.col("X") - F.col("_mx"), F.col("Y") - F.col("_my")
    corr = centred.groupBy("Var1", "Var2").agg(
        F.try_divide(F.sum(F.col("Count") * dx * dy),
                     F.sqrt(F.sum(F.col("Count") * dx * dx) * F.sum(F.col("Count") * dy * dy)))
        .alias("Correlation"))
    return joint.join(F.broadcast(corr), ["Var1", "Var2"]).select("Var1", "Var2", "X", "Y", "Count", "Correlation")


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str],
         var_name: str = "Var2", value_name: str = "value") -> DataFrame:
    """Wide to long."""
    return df.unpivot(list(ids), list(values), var_name, value_name)


def linear_forecast(series: DataFrame, time: str, value: str, periods: int = 2,
                    keys: Sequence[str] = (), fitted: str = "Forecasted") -> DataFrame:
    """Fit a line through one point per period and extend it ``periods`` steps.

    Every point weighs the same.  A group with a single period gets a flat
    line at its value.  Future rows carry a NULL ``value``.
    """
    keys = list(keys)
    fit = series.where(F.col(time).isNotNull() & F.col(value).isNotNull()).groupBy(*keys).agg(
        F.regr_slope(F.col(value), F.col(time)).alias("_b"),
        F.regr_intercept(F.col(value), F.col(time)).alias("_a"),
        F.avg(F.col(value)).alias("_mean"),
        F.max(F.col(time)).alias("_last"))
    fit = fit.select(*keys, F.coalesce("_b", F.lit(0.0)).alias("_b"),
                     F.coalesce("_a", "_mean").alias("_a"), "_last")
    future = fit.select(*keys, F.explode(F.sequence(F.col("_last") + F.lit(1),
                                                    F.col("_last") + F.lit(periods))).alias(time))
    rows = append_periods(series.select(*keys, time, value), time, future)
    out = _null_safe_join(rows, fit.select(*keys, "_a", "_b"), keys)
    return out.select(*keys, time, value,
                      (F.col("_a") + F.col("_b") * F.col(time)).alias(fitted))

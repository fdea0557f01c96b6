"""Grouped aggregates.  All plan as partial (map-side) then final aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)


def exact_mean(df: DataFrame, value: str) -> Column:
    """Arithmetic mean of the non-NULL values.

    Integral columns are summed exactly as ``long`` and divided once, so the
    result is the correctly rounded quotient; other types use ``avg``.
    """
    if isinstance(df.schema[value].dataType, _INTEGRAL):
        return F.sum(F.col(value).cast("long")) / F.count(F.col(value))
    return F.avg(F.col(value))


def count_by(df: DataFrame, keys: Sequence[str], name: str = "Count",
             drop_null_keys: bool = False) -> DataFrame:
    """Row count per key.  SQL semantics keep the NULL group unless asked not to."""
    if drop_null_keys:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def mean_by(df: DataFrame, keys: Sequence[str], value: str, name: str,
            count_name: str | None = None) -> DataFrame:
    """Mean of non-NULL ``value`` per key; ``count_name`` adds ``COUNT(*)`` of all rows."""
    aggs = []
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    aggs.append(exact_mean(df, value).cast("double").alias(name))
    return df.groupBy(*keys).agg(*aggs)


def extrema_by(df: DataFrame, keys: Sequence[str], value: str,
               max_name: str = "Max", min_name: str = "Min") -> DataFrame:
    """Maximum and minimum per group (or global when ``keys`` is empty)."""
    return df.groupBy(*keys).agg(F.max(value).alias(max_name), F.min(value).alias(min_name))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of a column."""
    return df.select(col).distinct()


def count_distinct(df: DataFrame, col: str, name: str = "CountDistinct") -> DataFrame:
    """Exact number of distinct non-NULL values, one row.

    Planned as a two-level aggregate (distinct by value, then count), so no
    single task sees every value.
    """
    return df.select(col).where(F.col(col).isNotNull()).distinct().agg(
        F.count(F.lit(1)).alias(name))


def pivot_table(df: DataFrame, index: Sequence[str], column: str, value: str,
                levels: Sequence | None = None) -> DataFrame:
    """Long to wide: one column per level of ``column``, absent cells 0.

    Without ``levels`` Spark first collects the distinct levels (a bounded
    list of column names).
    """
    grouped = df.groupBy(*index)
    pivoted = grouped.pivot(column, list(levels)) if levels is not None else grouped.pivot(column)
    out = pivoted.agg(F.sum(value))
    return out.fillna(0, subset=[c for c in out.columns if c not in index])


def hierarchy_totals(df: DataFrame, path: Sequence[str], value: str | None = None,
                     name: str = "Count", depth_name: str = "Depth") -> DataFrame:
    """Leaves and per-parent subtotals of a hierarchy, without the grand total.

    ``rollup`` computes all levels in one aggregation; ``grouping_id`` tells
    a real NULL leaf apart from a subtotal row.  Depth is the number of path
    columns that are grouped on (1 = top level).
    """
    measure = F.count(F.lit(1)) if value is None else F.sum(value)
    rolled = df.rollup(*path).agg(measure.alias(name), F.grouping_id().alias("_gid"))
    depth = F.lit(len(path))
    for i, _ in enumerate(path):
        depth = depth - ((F.col("_gid").bitwiseAND(F.lit(1 << (len(path) - 1 - i)))) > 0).cast("int")
    return (rolled.withColumn(depth_name, depth.cast("int"))
            .where(F.col(depth_name) > 0)
            .select(*path, depth_name, name))


def weighted_grid(df: DataFrame, x: str, y: str, weight: str | None = None,
                  y_bin: float | None = None, name: str = "Count") -> DataFrame:
    """Sum a weight (or count rows) per 2-D cell, binning ``y`` when a width is given."""
    ycol = F.col(y) if y_bin is None else (F.floor(F.col(y) / F.lit(y_bin)) * F.lit(y_bin))
    measure = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return df.groupBy(F.col(x).alias(x), ycol.alias(y)).agg(measure.alias(name))

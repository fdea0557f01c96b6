"""Set operations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union matching columns by name."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def append_periods(df: DataFrame, time: str, periods: DataFrame) -> DataFrame:
    """Append future keys; their measure columns are NULL."""
    return df.unionByName(periods, allowMissingColumns=True)


def node_set(edges: DataFrame, src: str, dst: str, name: str = "Node") -> DataFrame:
    """Distinct non-NULL values found at either end of an edge table."""
    return (edges.select(F.explode(F.array(F.col(src), F.col(dst))).alias(name))
            .where(F.col(name).isNotNull())
            .distinct())

"""Sorts, limits and top-k."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salarium.functions.cleaning import ordinal_encode


def sort_by(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Total sort; pass explicit ``asc_nulls_last``/``desc_nulls_last`` columns."""
    return df.orderBy(*order)


def sort_by_levels(df: DataFrame, levels_by_col: Mapping[str, Sequence]) -> DataFrame:
    """Sort on declared level orders; values not listed sort last."""
    order = [ordinal_encode(c, levels).asc_nulls_last() for c, levels in levels_by_col.items()]
    order += [F.col(c).asc_nulls_last() for c in levels_by_col]
    return df.orderBy(*order)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``.

    Planned as ``TakeOrderedAndProject``: every task keeps its own best k,
    so only k rows per task move, never a full sort.
    """
    return sort_by(df, order).limit(k)


def preview(df: DataFrame, n: int = 10, order: Sequence[Column] | None = None) -> DataFrame:
    """``n`` rows; give an order for a repeatable choice."""
    return (sort_by(df, order) if order else df).limit(n)
